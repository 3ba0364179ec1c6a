SELECT DISTINCT request_id, result_id, posting_id, requested_at, pulled_at
FROM posting_removals
JOIN valid_results USING (posting_id)
WHERE epoch_us(pulled_at) - epoch_us(requested_at) BETWEEN 1 AND 30 * 86400000000
