WITH winners AS (
    SELECT posting_id, first(result_id ORDER BY pulled_at, result_id) AS winner_result_id
    FROM valid_results
    ANTI JOIN postings USING (posting_id)
    GROUP BY posting_id
)
SELECT result_id, posting_id,
       CASE WHEN posting_id IS NULL THEN 'malformed'
            WHEN result_id = winner_result_id THEN 'new'
            ELSE 'duplicate'
       END AS outcome,
       winner_result_id
FROM unique_results
LEFT JOIN valid_results USING (result_id)
LEFT JOIN winners USING (posting_id)
