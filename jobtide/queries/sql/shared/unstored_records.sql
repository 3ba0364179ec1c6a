-- The valid records of unlogged runs whose id is not stored.
SELECT *
FROM parsed__fetched_results
WHERE reason IS NULL
  AND posting_id NOT IN (SELECT posting_id FROM postings)
  AND pulled_at NOT IN (SELECT run_timestamp FROM run_log)
