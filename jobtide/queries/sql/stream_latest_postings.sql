SELECT posting_id, min(pulled_at) OVER (PARTITION BY posting_id) AS first_seen, pulled_at AS last_seen,
       result_id, title, salary_min, salary_max
FROM valid_results
QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY pulled_at DESC, result_id DESC) = 1
