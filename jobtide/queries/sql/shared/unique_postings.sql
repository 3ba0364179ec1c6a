SELECT DISTINCT *,
       CASE WHEN 0 < salary_min AND salary_min <= salary_max THEN (salary_min + salary_max) / 2 END AS pay,
       date_trunc('week', pulled_at AT TIME ZONE 'UTC')::DATE AS week_start,
       epoch_us(max(pulled_at) OVER ()) - epoch_us(pulled_at) < 28 * 86400000000 AS recent
FROM postings
