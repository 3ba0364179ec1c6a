SELECT city_query, title_bucket, skill,
       (row_number() OVER (PARTITION BY city_query, title_bucket ORDER BY count(*) DESC, skill))::INT AS place,
       count(*) AS posting_count, count(*) / min(postings) AS share
FROM stored_tags
JOIN (SELECT city_query, title_bucket, count(*) AS postings FROM unique_postings GROUP BY ALL)
USING (city_query, title_bucket)
GROUP BY city_query, title_bucket, skill
QUALIFY place <= 5
