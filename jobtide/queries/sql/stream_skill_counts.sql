WITH first_arrivals AS (
    SELECT * FROM tagged__valid_results
    QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY landed_at, result_id) = 1
)
SELECT skill, count(*) AS posting_count,
       count(*) FILTER (title_bucket = 'data analyst') AS data_analyst_count,
       count(*) FILTER (title_bucket = 'business analyst') AS business_analyst_count
FROM (SELECT title_bucket, unnest(skill_list) AS skill FROM first_arrivals)
GROUP BY skill
