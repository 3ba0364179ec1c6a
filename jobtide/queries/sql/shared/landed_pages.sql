SELECT DISTINCT *,
       CASE WHEN status < 400 AND json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body END AS content,
       coalesce((content ->> 'count')::BIGINT, 0) AS reported_count,
       coalesce(json_extract(content, '$.results[*]')::VARCHAR[], []) AS results
FROM search_pages
