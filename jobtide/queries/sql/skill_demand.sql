SELECT skill, count(DISTINCT posting_id) AS posting_count FROM posting_skills GROUP BY skill
