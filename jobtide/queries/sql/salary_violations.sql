SELECT DISTINCT posting_id, salary_min, salary_max FROM postings WHERE salary_min > salary_max
