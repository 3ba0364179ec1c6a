SELECT title_bucket, city_query, search_ord FROM grid
