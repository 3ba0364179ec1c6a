SELECT posting_id, min(pulled_at) AS first_seen, max(pulled_at) AS last_seen, count(*) AS sightings,
       count(DISTINCT run_no) AS runs_seen, max(run_no) - min(run_no) + 1 - runs_seen AS runs_missed,
       count(DISTINCT city_query) AS cities, bool_or(run_no = last_run_no) AS still_listed
FROM valid_results
GROUP BY posting_id
