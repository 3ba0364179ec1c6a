SELECT title_bucket, skill, count(*) FILTER (has_skill) AS n_with, median(pay) FILTER (has_skill) AS median_with,
       count(*) FILTER (NOT has_skill) AS n_without, median(pay) FILTER (NOT has_skill) AS median_without,
       median_with / median_without AS pay_ratio
FROM (
    SELECT title_bucket, skill, pay, coalesce(list_contains(skill_list, skill), false) AS has_skill
    FROM unique_postings
    LEFT JOIN tag_lists USING (posting_id)
    JOIN (SELECT DISTINCT title_bucket, skill FROM stored_tags WHERE pay IS NOT NULL) USING (title_bucket)
    WHERE pay IS NOT NULL
)
GROUP BY title_bucket, skill
