SELECT title_bucket, city_query, count(DISTINCT posting_id) AS seen, count(*) FILTER (place = 1) AS credited,
       count(DISTINCT posting_id) FILTER (cells = 1) AS only_here,
       count(DISTINCT posting_id) FILTER (titles > 1) AS other_title
FROM (SELECT *, row_number() OVER (PARTITION BY posting_id ORDER BY pulled_at, result_id) AS place FROM valid_results)
JOIN (
    SELECT posting_id, count(DISTINCT (title_bucket, city_query)) AS cells, count(DISTINCT title_bucket) AS titles
    FROM valid_results
    GROUP BY posting_id
) USING (posting_id)
GROUP BY title_bucket, city_query
