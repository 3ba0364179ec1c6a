SELECT 'postings' AS table_name, posting_id, count(*) AS rows_before, 1::BIGINT AS rows_after
FROM postings
GROUP BY posting_id
HAVING rows_before > 1
UNION ALL
SELECT 'posting_skills', posting_id, count(*) AS rows_before, coalesce(min(len(skill_list)), 0) AS rows_after
FROM posting_skills
LEFT JOIN tag_lists USING (posting_id)
GROUP BY posting_id
HAVING rows_before > rows_after
