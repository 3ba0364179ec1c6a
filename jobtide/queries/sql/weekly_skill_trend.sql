WITH weeks AS (
    SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAYS))::DATE AS week_start
    FROM unique_postings
)
SELECT week_start, skill, count(posting_id) AS new_postings,
       new_postings - lag(new_postings) OVER (PARTITION BY skill ORDER BY week_start) AS weekly_change,
       (SELECT count(DISTINCT run_timestamp) >= 4
        FROM run_log WHERE run_timestamp AT TIME ZONE 'UTC' < week_start + 7) AS trend_ready
FROM (SELECT week_start, unnest((SELECT list(DISTINCT skill) FROM stored_tags)) AS skill FROM weeks)
LEFT JOIN stored_tags USING (week_start, skill)
GROUP BY week_start, skill
