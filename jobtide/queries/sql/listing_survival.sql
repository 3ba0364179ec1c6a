WITH lives AS (
    SELECT first(title_bucket ORDER BY pulled_at, result_id) AS title_bucket,
           (max(run_no) - min(run_no) + 1)::INT AS duration, bool_and(run_no < last_run_no) AS has_ended
    FROM valid_results
    GROUP BY posting_id
), steps AS (
    SELECT title_bucket, duration,
           (SELECT count(*) FROM lives o WHERE o.title_bucket = l.title_bucket AND o.duration >= l.duration) AS at_risk,
           count(*) FILTER (has_ended) AS ended
    FROM lives l
    GROUP BY title_bucket, duration
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY title_bucket ORDER BY duration) AS survival FROM steps
