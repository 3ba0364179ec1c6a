SELECT r.* REPLACE (
           coalesce(added, 0) AS new_inserts,
           r.skipped_duplicates + r.new_inserts - coalesce(added, 0) AS skipped_duplicates
       )
FROM counted_runs r
LEFT JOIN (SELECT pulled_at, count(*) AS added FROM first_unstored_records GROUP BY ALL) ON pulled_at = run_timestamp
WHERE run_timestamp NOT IN (SELECT run_timestamp FROM run_log)
