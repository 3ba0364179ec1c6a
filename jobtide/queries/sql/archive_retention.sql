SELECT run_timestamp, count(*) AS files, sum(len(results))::BIGINT AS results_before,
       epoch_us(max(run_timestamp) OVER ()) - epoch_us(run_timestamp) > 90 * 86400000000 AS expired,
       CASE WHEN expired THEN 0 ELSE results_before END AS results_after
FROM archive_documents
GROUP BY run_timestamp
