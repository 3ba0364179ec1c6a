SELECT pulled_at, title_bucket, city_query, page,
       CASE WHEN g.search_ord IS NULL THEN 'outside_grid'
            WHEN n.succeeded IS NULL THEN 'not_needed'
            WHEN n.succeeded THEN 'used'
            ELSE 'search_failed'
       END AS usage
FROM landed_pages
LEFT JOIN grid g USING (title_bucket, city_query)
LEFT JOIN needed_pages n USING (pulled_at, title_bucket, city_query, page)
