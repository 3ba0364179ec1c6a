WITH states AS (
    SELECT posting_id, pulled_at, title, description, salary_min, salary_max,
           to_json((title, description, salary_min, salary_max))::VARCHAR AS state
    FROM valid_results
    QUALIFY row_number() OVER (PARTITION BY posting_id, pulled_at ORDER BY result_id) = 1
), changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY posting_id ORDER BY pulled_at)
)
SELECT posting_id, (row_number() OVER timeline)::INT AS version, pulled_at AS valid_from,
       lead(pulled_at) OVER timeline AS valid_to, title, description, salary_min, salary_max
FROM changes
WINDOW timeline AS (PARTITION BY posting_id ORDER BY pulled_at)
