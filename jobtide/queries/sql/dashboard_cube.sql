SELECT (2 * grouping(city_query, title_bucket) + (s.skill IS NULL)::INT)::INT AS level,
       coalesce(s.city_query, '(all)') AS city_query, coalesce(s.title_bucket, '(all)') AS title_bucket,
       coalesce(s.skill, '(all)') AS skill, count(*) AS posting_count, count(DISTINCT company) AS companies,
       avg(salary_min) AS mean_min, avg(salary_max) AS mean_max
FROM (SELECT * FROM stored_tags UNION ALL BY NAME SELECT * FROM unique_postings) s
GROUP BY s.skill, CUBE (s.city_query, s.title_bucket)
