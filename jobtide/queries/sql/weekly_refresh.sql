SELECT skill, count(*) AS posting_count,
       count(*) FILTER (title_bucket = 'data analyst') AS data_analyst_count,
       count(*) FILTER (title_bucket = 'business analyst') AS business_analyst_count
FROM (SELECT posting_id, skill FROM posting_skills UNION SELECT posting_id, unnest(skill_list) FROM ingested_postings)
JOIN (SELECT posting_id, title_bucket FROM postings UNION SELECT posting_id, title_bucket FROM ingested_postings)
USING (posting_id)
GROUP BY skill
