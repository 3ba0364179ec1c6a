SELECT skill, count(*) AS posting_count,
       count(*) FILTER (title_bucket = 'data analyst') AS data_analyst_count,
       count(*) FILTER (title_bucket = 'business analyst') AS business_analyst_count,
       count(*) FILTER (pulled_at = (SELECT max(pulled_at) FROM postings)) AS added
FROM stored_tags
GROUP BY skill
