SELECT skill, any_value(pattern) IS NOT NULL AS in_dictionary,
       count(*) FILTER (matches AND carries) AS confirmed,
       count(*) FILTER (matches AND carries IS NULL) AS missing,
       count(*) FILTER (carries AND matches IS NULL) AS stale
FROM (SELECT posting_id, unnest(skill_list) AS skill, true AS matches FROM tagged__unique_postings)
FULL JOIN (SELECT posting_id, skill, true AS carries FROM stored_tags) USING (posting_id, skill)
FULL JOIN skill_dictionary USING (skill)
GROUP BY skill
