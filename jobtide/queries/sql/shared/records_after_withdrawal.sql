-- The first record of each unstored id, leaving out the earliest unlogged run.
WITH withdrawn AS (
    SELECT min(pulled_at) AS run FROM search_pages WHERE pulled_at NOT IN (SELECT run_timestamp FROM run_log)
)
SELECT *, posting_id IN (SELECT posting_id FROM unstored_records JOIN withdrawn ON pulled_at = run) AS reassigned
FROM unstored_records
WHERE pulled_at > (SELECT run FROM withdrawn)
QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY pulled_at, seq) = 1
