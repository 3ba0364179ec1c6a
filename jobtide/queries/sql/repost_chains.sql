WITH gaps AS (
    SELECT *, lower(title) AS title_key,
           epoch_us(pulled_at) - lag(epoch_us(pulled_at))
               OVER (PARTITION BY company, city_query, lower(title) ORDER BY pulled_at, posting_id) AS gap
    FROM unique_postings
    WHERE company <> ''
), chains AS (
    SELECT *,
           count(*) FILTER (gap > 30 * 86400000000)
               OVER (PARTITION BY company, city_query, title_key ORDER BY pulled_at, posting_id) AS chain
    FROM gaps
)
SELECT first(posting_id ORDER BY pulled_at, posting_id) AS first_posting_id, company, city_query, title_key,
       min(pulled_at) AS started_at, max(pulled_at) AS ended_at, count(*) AS posting_count
FROM chains
GROUP BY company, city_query, title_key, chain
HAVING count(*) > 1
