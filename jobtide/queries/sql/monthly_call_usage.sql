SELECT date_trunc('month', run_timestamp AT TIME ZONE 'UTC')::DATE AS month_start,
       count(DISTINCT run_timestamp) AS runs, sum(combinations_queried)::BIGINT AS searches,
       sum(actual_api_calls)::BIGINT AS calls, 2 * searches AS max_calls,
       sum(new_inserts) / nullif(calls, 0) AS new_per_call
FROM run_log
GROUP BY month_start
