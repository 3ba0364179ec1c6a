WITH loaded AS (
    SELECT * FROM tagged__parsed__fetched_results
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY pulled_at, seq) = 1
)
SELECT pulled_at, count(posting_id) AS new_postings, coalesce(sum(len(skill_list)), 0)::BIGINT AS new_tags,
       (sum(count(posting_id)) OVER (ORDER BY pulled_at))::BIGINT AS postings_after
FROM (SELECT DISTINCT pulled_at FROM search_pages)
LEFT JOIN loaded USING (pulled_at)
GROUP BY pulled_at
