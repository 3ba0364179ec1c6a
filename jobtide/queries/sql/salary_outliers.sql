SELECT posting_id, city_query, title_bucket, pay, q1, q3, CASE WHEN pay < q1 THEN 'low' ELSE 'high' END AS side
FROM unique_postings
JOIN (
    SELECT city_query, title_bucket, quantile_cont(pay, 0.25) AS q1, quantile_cont(pay, 0.75) AS q3
    FROM unique_postings
    GROUP BY ALL
) USING (city_query, title_bucket)
WHERE pay NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
