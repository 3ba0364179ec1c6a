-- The counters of every planned search of the unlogged runs.
SELECT pulled_at, title_bucket, city_query, calls IS NULL AS failed, reported_total,
       coalesce(cap_hit, false) AS cap_hit, coalesce(calls, 0) AS calls, coalesce(fetched, 0) AS fetched,
       coalesce(added, 0) AS new_inserts, coalesce(fetched - malformed, 0) - coalesce(added, 0) AS duplicates,
       coalesce(malformed, 0) AS malformed
FROM (SELECT *, unnest((SELECT list(DISTINCT pulled_at) FROM search_pages)) AS pulled_at FROM grid)
LEFT JOIN counted_searches USING (pulled_at, title_bucket, city_query)
LEFT JOIN (SELECT pulled_at, title_bucket, city_query, count(*) AS added FROM first_unstored_records GROUP BY ALL)
USING (pulled_at, title_bucket, city_query)
WHERE pulled_at NOT IN (SELECT run_timestamp FROM run_log)
