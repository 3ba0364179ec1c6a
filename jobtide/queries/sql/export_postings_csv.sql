SELECT posting_id, nullif(COLUMNS(['title', 'company', 'location']), '') AS '\0', salary_min, salary_max,
       nullif(COLUMNS(['currency', 'category', 'contract_type', 'created_date']), '') AS '\0',
       strftime(pulled_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f+00:00') AS pulled_at,
       nullif(COLUMNS(['title_bucket', 'city_query', 'redirect_url']), '') AS '\0', skills
FROM flat_postings
