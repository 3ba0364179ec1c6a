SELECT *, CASE WHEN json_type(record, '$.title') = 'VARCHAR' THEN record ->> 'title' END AS title
FROM (
    SELECT pulled_at, title_bucket, city_query, page, (generate_subscripts(results, 1) - 1)::INT AS pos,
           strftime(pulled_at AT TIME ZONE 'UTC', '%Y%m%d_%H%M%S') AS run_id, reported_count,
           unnest(results) AS record
    FROM landed_pages
)
