WITH listings AS (
    SELECT posting_id, run_no, lag(run_no) OVER timeline AS previous, lead(run_no) OVER timeline AS next
    FROM (SELECT DISTINCT posting_id, run_no FROM valid_results)
    WINDOW timeline AS (PARTITION BY posting_id ORDER BY run_no)
)
SELECT pulled_at, count(posting_id) AS listed, count(posting_id) FILTER (previous IS NULL) AS first_time,
       count(*) FILTER (previous = r.run_no - 1) AS kept, count(*) FILTER (previous < r.run_no - 1) AS returned,
       (SELECT count(*) FROM listings l WHERE l.run_no = r.run_no - 1 AND l.next IS DISTINCT FROM r.run_no) AS dropped
FROM result_runs r
LEFT JOIN listings USING (run_no)
GROUP BY pulled_at, r.run_no
