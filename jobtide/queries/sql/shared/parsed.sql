-- The rows of a source with the posting fields of their JSON payload and the reason to reject it.
SELECT * EXCLUDE (doc, id_json, title_json),
       CASE WHEN doc IS NULL THEN 'not_object'
            WHEN id_json IN ('null', '""', 'false', '[]', '{}') OR try_cast(id_json AS DOUBLE) = 0 THEN 'no_id'
            WHEN title_json IN ('null', '""', 'false', '[]', '{}') OR try_cast(title_json AS DOUBLE) = 0 THEN 'no_title'
       END AS reason,
       doc ->> 'id' AS posting_id,
       doc ->> 'title' AS title,
       doc ->> '$.company.display_name' AS company,
       doc ->> '$.location.display_name' AS location,
       list_filter([try_cast(doc ->> 'salary_min' AS DOUBLE)], lambda s: isfinite(s))[1] AS salary_min,
       list_filter([try_cast(doc ->> 'salary_max' AS DOUBLE)], lambda s: isfinite(s))[1] AS salary_max,
       'INR' AS currency,
       doc ->> '$.category.label' AS category,
       doc ->> 'contract_type' AS contract_type,
       doc ->> 'created' AS created_date,
       doc ->> 'description' AS description,
       doc ->> 'redirect_url' AS redirect_url
FROM (
    SELECT *,
           CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS doc,
           coalesce((doc -> 'id')::VARCHAR, 'null') AS id_json,
           coalesce((doc -> 'title')::VARCHAR, 'null') AS title_json
    FROM $source
)
