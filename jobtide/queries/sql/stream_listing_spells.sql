WITH gaps AS (
    SELECT posting_id, pulled_at,
           epoch_us(pulled_at) - lag(epoch_us(pulled_at)) OVER (PARTITION BY posting_id ORDER BY pulled_at) AS gap
    FROM valid_results
), spells AS (
    SELECT *, count(*) FILTER (gap > 10 * 86400000000) OVER (PARTITION BY posting_id ORDER BY pulled_at) AS spell
    FROM gaps
)
SELECT posting_id, min(pulled_at) AS started_at, max(pulled_at) AS ended_at, count(*) AS sightings
FROM spells
GROUP BY posting_id, spell
