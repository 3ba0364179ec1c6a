SELECT posting_id, title_bucket, city_query, pay,
       cume_dist() OVER (PARTITION BY title_bucket ORDER BY pay) AS role_percentile,
       cume_dist() OVER (PARTITION BY title_bucket, city_query ORDER BY pay) AS city_percentile
FROM unique_postings
WHERE pay IS NOT NULL
