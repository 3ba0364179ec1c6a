SELECT (SELECT count(*) FROM postings) AS postings, count(*) AS posting_skills, count(DISTINCT skill) AS distinct_skills
FROM posting_skills
