SELECT pulled_at, title_bucket, city_query, reported_total, sum(len(results))::BIGINT AS fetched,
       count(*)::INT AS calls, reported_total > 100 AS cap_hit
FROM needed_pages
WHERE succeeded
GROUP BY ALL
