SELECT *, bool_and(status <> 'FAIL') OVER () AS passed
FROM (
    SELECT * FROM offender_checks
    UNION ALL SELECT *, NULL, NULL FROM latest_run_checks
    UNION ALL SELECT 'postings', 'INFO', count(*), NULL, NULL FROM postings
    UNION ALL SELECT 'posting_skills', 'INFO', count(*), NULL, NULL FROM posting_skills
    UNION ALL SELECT 'distinct_skills', 'INFO', count(DISTINCT skill), NULL, NULL FROM posting_skills
)
