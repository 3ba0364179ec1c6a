SELECT posting_id, title, company, location, salary_min, salary_max, currency, category, contract_type,
       created_date, pulled_at, title_bucket, city_query, redirect_url, array_to_string(skill_list, '|') AS skills
FROM unique_postings
LEFT JOIN tag_lists USING (posting_id)
