SELECT * FROM (SELECT DISTINCT * FROM posting_skills) JOIN unique_postings USING (posting_id)
