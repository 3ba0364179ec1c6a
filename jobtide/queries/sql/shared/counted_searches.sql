WITH outcomes AS (
    SELECT *,
           reason IS NULL
               AND posting_id NOT IN (SELECT posting_id FROM postings)
               AND row_number() OVER (PARTITION BY posting_id, reason ORDER BY pulled_at, seq) = 1 AS is_new
    FROM parsed__fetched_results
)
SELECT s.*, count(seq) FILTER (is_new) AS new_inserts,
       count(seq) FILTER (reason IS NULL AND NOT is_new) AS duplicates, count(reason) AS malformed
FROM successful_searches s
LEFT JOIN outcomes USING (pulled_at, title_bucket, city_query)
GROUP BY ALL
