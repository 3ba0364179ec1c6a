SELECT result_id, posting_id, array_to_string(skill_list, '|') AS skills,
       coalesce(len(skill_list), 0)::INT AS skill_count
FROM tagged__valid_results
