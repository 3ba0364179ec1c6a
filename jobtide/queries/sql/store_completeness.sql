SELECT pulled_at, column_name, count(*) AS posting_count, count(*) - count(value) AS null_count,
       count(*) FILTER (value = '') AS empty_count, count(*) FILTER (value <> '') / count(*) AS filled_share,
       count(DISTINCT value) AS distinct_values
FROM (SELECT * REPLACE (salary_min::VARCHAR AS salary_min, salary_max::VARCHAR AS salary_max) FROM unique_postings)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    company, location, salary_min, salary_max, category, contract_type, created_date, description, redirect_url
))
GROUP BY pulled_at, column_name
