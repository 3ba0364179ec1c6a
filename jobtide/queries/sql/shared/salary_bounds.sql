SELECT *, 'salary_min' AS bound, salary_min AS salary FROM unique_postings
UNION ALL
SELECT *, 'salary_max', salary_max FROM unique_postings
