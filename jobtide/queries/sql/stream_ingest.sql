SELECT posting_id, title, pulled_at, title_bucket, city_query, array_to_string(list_sort(skill_list), '|') AS skills
FROM tagged__unstored_records
JOIN (SELECT pulled_at, max(landed_at) AS arrived_at FROM search_pages GROUP BY pulled_at) USING (pulled_at)
QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY arrived_at, pulled_at, seq) = 1
