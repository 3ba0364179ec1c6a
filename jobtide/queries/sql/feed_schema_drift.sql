WITH objects AS (
    SELECT pulled_at, payload, count(*) OVER (PARTITION BY pulled_at) AS objects
    FROM unique_results
    WHERE json_type(try_cast(payload AS JSON)) = 'OBJECT'
), fields AS (
    SELECT pulled_at, objects, unnest(json_keys(payload)) AS field_name, unnest(json_type(payload, '$.*')) AS kind
    FROM objects
), counted AS (
    SELECT pulled_at, field_name,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind)
           END AS json_type,
           count(*) AS records, count(*) / min(objects) AS share
    FROM fields
    GROUP BY ALL
)
SELECT *, pulled_at = min(pulled_at) OVER (PARTITION BY field_name, json_type) AS is_new FROM counted
