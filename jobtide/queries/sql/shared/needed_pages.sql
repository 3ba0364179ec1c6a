-- One row per page that a planned search needs, landed or not.
SELECT *, bool_and(content IS NOT NULL) OVER (PARTITION BY pulled_at, search_ord) AS succeeded
FROM (
    SELECT planned.*, first.reported_count AS reported_total,
           unnest(CASE WHEN first.reported_count > 50 THEN [1, 2] ELSE [1] END) AS page
    FROM (SELECT *, unnest((SELECT list(DISTINCT pulled_at) FROM search_pages)) AS pulled_at FROM grid) planned
    LEFT JOIN (SELECT * FROM landed_pages WHERE page = 1) first USING (pulled_at, title_bucket, city_query)
)
LEFT JOIN landed_pages USING (pulled_at, title_bucket, city_query, page)
