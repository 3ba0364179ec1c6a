SELECT posting_id, count(*) AS posting_rows,
       (SELECT count(*) FROM posting_skills t WHERE t.posting_id = p.posting_id) AS tag_rows
FROM postings p
ANTI JOIN posting_removals USING (posting_id)
GROUP BY posting_id
