SELECT result_id, pulled_at, reason, payload FROM parsed__unique_results WHERE reason IS NOT NULL
