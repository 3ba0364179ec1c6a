SELECT *
FROM parsed__unique_results
JOIN result_runs USING (pulled_at)
WHERE reason IS NULL
