SELECT *
FROM offender_checks
LEFT JOIN (
    (SELECT 'duplicate_ids' AS check_name, posting_id, count(*) AS cnt
     FROM postings GROUP BY posting_id HAVING cnt > 1 ORDER BY posting_id LIMIT 10)
    UNION ALL BY NAME
    (SELECT 'salary_order' AS check_name, posting_id, salary_min, salary_max
     FROM postings WHERE salary_min > salary_max ORDER BY posting_id LIMIT 10)
) USING (check_name)
