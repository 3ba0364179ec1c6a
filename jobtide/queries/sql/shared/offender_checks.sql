SELECT check_name, CASE WHEN len(ids) > 0 THEN severity ELSE 'PASS' END AS status,
       coalesce(len(ids), 0) AS observed, array_to_string(list_sort(ids)[:10], ',') AS sample,
       greatest(observed - 10, 0) AS more
FROM (
    SELECT 'duplicate_ids' AS check_name, 'FAIL' AS severity, list(posting_id) AS ids
    FROM (SELECT posting_id FROM postings GROUP BY posting_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'salary_order', 'WARN', list(posting_id) FROM postings WHERE salary_min > salary_max
)
