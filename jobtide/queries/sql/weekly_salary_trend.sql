SELECT week_start, city_query, title_bucket, count(*) AS new_postings,
       avg(salary_min) AS mean_min, avg(salary_max) AS mean_max,
       mean_min - lag(mean_min) OVER weeks AS change_min, mean_max - lag(mean_max) OVER weeks AS change_max,
       (SELECT count(DISTINCT run_timestamp) >= 4
        FROM run_log WHERE run_timestamp AT TIME ZONE 'UTC' < week_start + 7) AS trend_ready
FROM unique_postings
GROUP BY week_start, city_query, title_bucket
WINDOW weeks AS (PARTITION BY city_query, title_bucket ORDER BY week_start)
