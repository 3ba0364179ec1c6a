SELECT title_bucket, count(*) AS posting_count, count(*) / (SELECT count(*) FROM unique_postings) AS share
FROM unique_postings
GROUP BY title_bucket
