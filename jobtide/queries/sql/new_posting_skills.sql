SELECT posting_id, unnest(skill_list) AS skill
FROM (
    SELECT * FROM tagged__valid_results
    WHERE posting_id NOT IN (SELECT posting_id FROM postings)
    QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY pulled_at, result_id) = 1
)
EXCEPT
SELECT posting_id, skill FROM posting_skills
