SELECT posting_id, title, salary_min, salary_max, pulled_at, title_bucket, city_query,
       array_to_string(list_sort(skill_list), '|') AS skills, reassigned
FROM tagged__records_after_withdrawal
