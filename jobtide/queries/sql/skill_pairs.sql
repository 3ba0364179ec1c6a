SELECT skill_a, skill_b, together, a.posting_count AS count_a, b.posting_count AS count_b,
       together * (SELECT count(*) FROM unique_postings) / (count_a * count_b) AS lift,
       together / (count_a + count_b - together) AS jaccard
FROM (
    SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS together
    FROM stored_tags a
    JOIN stored_tags b ON a.posting_id = b.posting_id AND a.skill < b.skill
    GROUP BY ALL
)
JOIN counted_skills a ON a.skill = skill_a
JOIN counted_skills b ON b.skill = skill_b
