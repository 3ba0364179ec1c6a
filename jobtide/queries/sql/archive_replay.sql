SELECT posting_id, title, company, location, salary_min, salary_max, currency, category, contract_type,
       created_date, pulled_at, description, redirect_url, title_bucket, city_query,
       array_to_string(list_sort(skill_list), '|') AS skills
FROM tagged__parsed__archived_results
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY pulled_at, file_name, pos) = 1
