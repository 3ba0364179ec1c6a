SELECT posting_id, skill, count(*) AS cnt FROM posting_skills ANTI JOIN postings USING (posting_id) GROUP BY ALL
