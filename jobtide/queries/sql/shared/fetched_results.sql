SELECT *, row_number() OVER (PARTITION BY pulled_at ORDER BY search_ord, page, pos) - 1 AS seq
FROM (
    SELECT pulled_at, title_bucket, city_query, search_ord, page,
           unnest(results) AS payload, generate_subscripts(results, 1) AS pos
    FROM needed_pages
    WHERE succeeded
)
