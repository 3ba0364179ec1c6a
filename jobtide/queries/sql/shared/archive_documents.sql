SELECT file_name, (doc ->> 'run_timestamp')::TIMESTAMPTZ AS run_timestamp,
       json_extract(doc, '$.results[*]')::VARCHAR[] AS results
FROM (SELECT file_name, try_cast(file_text AS JSON) AS doc FROM run_archives)
WHERE doc IS NOT NULL
