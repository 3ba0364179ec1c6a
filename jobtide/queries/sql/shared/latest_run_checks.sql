SELECT check_name,
       CASE WHEN check_name <> 'malformed_skipped' OR observed IS NULL THEN 'INFO'
            WHEN observed > 0 THEN 'WARN'
            ELSE 'PASS'
       END AS status,
       observed::BIGINT AS observed
FROM (
    SELECT unnest(['malformed_skipped', 'actual_api_calls', 'pagination_warnings']) AS check_name,
           unnest([sum(malformed_skipped), sum(actual_api_calls), sum(pagination_warnings)]) AS observed
    FROM run_log
    WHERE run_timestamp = (SELECT max(run_timestamp) FROM run_log)
)
