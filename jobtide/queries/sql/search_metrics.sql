SELECT pulled_at, title_bucket, city_query, fetched, new_inserts, duplicates, malformed, cap_hit
FROM counted_searches
