SELECT posting_id, count(*) AS cnt FROM postings GROUP BY posting_id HAVING cnt > 1
