SELECT pulled_at, row_number() OVER (ORDER BY pulled_at) AS run_no, count(*) OVER () AS last_run_no
FROM raw_results
GROUP BY pulled_at
