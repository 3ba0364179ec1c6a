SELECT city_query, bound, count(*) AS postings, count(salary) AS n, min(salary) AS lowest,
       quantile_cont(salary, 0.25) AS q1, median(salary) AS median, quantile_cont(salary, 0.75) AS q3,
       max(salary) AS highest, avg(salary) AS mean
FROM salary_bounds
GROUP BY ALL
