SELECT *, coalesce(logged_inserts = rows_added, false) AS matches
FROM (
    SELECT run_timestamp,
           (SELECT count(*) FROM postings WHERE pulled_at < run_timestamp) AS rows_before,
           (SELECT count(*) FROM postings WHERE pulled_at = run_timestamp) AS rows_added,
           (SELECT count(*) FROM postings WHERE pulled_at <= run_timestamp) AS rows_after,
           (SELECT sum(new_inserts)::BIGINT FROM run_log l WHERE l.run_timestamp = r.run_timestamp) AS logged_inserts
    FROM (SELECT run_timestamp FROM run_log UNION SELECT pulled_at FROM postings) r
)
