SELECT *
FROM (SELECT posting_id, unnest(skill_list) AS skill, pulled_at FROM tagged__unique_postings)
ANTI JOIN posting_skills USING (posting_id, skill)
