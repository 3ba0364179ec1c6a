SELECT posting_id, list(skill ORDER BY skill) AS skill_list FROM stored_tags GROUP BY posting_id
