SELECT posting_id, title, company, salary_min, salary_max, pulled_at, title_bucket, city_query, false AS inserted
FROM unique_postings
UNION ALL
SELECT posting_id, title, company, salary_min, salary_max, pulled_at, title_bucket, city_query, true
FROM valid_results
WHERE posting_id NOT IN (SELECT posting_id FROM postings)
QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY pulled_at, result_id) = 1
