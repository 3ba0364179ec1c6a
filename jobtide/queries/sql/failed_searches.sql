SELECT pulled_at, title_bucket, city_query, search_ord, page AS failed_page, status,
       CASE WHEN landed_at IS NULL THEN 'absent'
            WHEN status IS NULL THEN 'no_response'
            WHEN status >= 400 THEN 'http_error'
            ELSE 'bad_body'
       END AS reason
FROM needed_pages
WHERE content IS NULL
QUALIFY row_number() OVER (PARTITION BY pulled_at, search_ord ORDER BY page) = 1
