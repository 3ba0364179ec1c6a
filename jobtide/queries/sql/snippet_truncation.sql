SELECT title_bucket,
       CASE WHEN coalesce(description, '') = '' THEN 'missing'
            WHEN description LIKE '%…' THEN 'cut'
            ELSE 'whole'
       END AS snippet,
       count(*) AS posting_count, count(skill_list) AS tagged_count,
       avg(coalesce(len(skill_list), 0)) AS mean_tags, avg(coalesce(length(description), 0)) AS mean_chars
FROM unique_postings
LEFT JOIN tag_lists USING (posting_id)
GROUP BY ALL
