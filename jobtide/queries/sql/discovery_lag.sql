SELECT city_query, count(*) AS posting_count, count(*) - count(hours) AS unusable,
       count(*) FILTER (hours < 0) AS future, quantile_cont(hours, 0.5) FILTER (hours >= 0) AS median_hours,
       quantile_cont(hours, 0.9) FILTER (hours >= 0) AS p90_hours
FROM (
    SELECT city_query,
           CASE WHEN regexp_full_match(created_date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)')
                THEN (epoch_us(pulled_at) - epoch_us(try_cast(created_date AS TIMESTAMPTZ))) / 3.6e9
           END AS hours
    FROM unique_postings
)
GROUP BY city_query
