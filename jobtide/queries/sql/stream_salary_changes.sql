SELECT result_id, posting_id, seen.pulled_at, stored.salary_min AS stored_min, stored.salary_max AS stored_max,
       seen.salary_min AS seen_min, seen.salary_max AS seen_max
FROM valid_results seen
JOIN unique_postings stored USING (posting_id)
WHERE stored_min IS DISTINCT FROM seen_min OR stored_max IS DISTINCT FROM seen_max
