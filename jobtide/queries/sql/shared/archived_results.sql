SELECT *, payload ->> '_title_bucket' AS title_bucket, payload ->> '_city_query' AS city_query
FROM (
    SELECT file_name, run_timestamp AS pulled_at, unnest(results) AS payload, generate_subscripts(results, 1) AS pos
    FROM archive_documents
)
