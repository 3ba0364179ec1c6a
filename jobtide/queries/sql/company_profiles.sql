SELECT company, count(*) AS posting_count, count(DISTINCT city_query) AS cities, min(pulled_at) AS first_seen,
       max(pulled_at) AS last_seen, count(DISTINCT week_start) AS active_weeks, median(pay) AS median_pay,
       min(top_skills) AS top_skills
FROM unique_postings
LEFT JOIN (
    SELECT company, array_to_string(list(skill ORDER BY postings DESC, skill)[:3], '|') AS top_skills
    FROM (SELECT company, skill, count(*) AS postings FROM stored_tags GROUP BY ALL)
    GROUP BY company
) USING (company)
WHERE company IS NOT NULL
GROUP BY company
