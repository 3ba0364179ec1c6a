SELECT city_query, sum(postings)::BIGINT AS posting_count, count(*) AS companies,
       first(company ORDER BY postings DESC, company) AS top_company, max(share) AS top_share,
       sum(share * share) AS hhi
FROM (
    SELECT city_query, company, count(*) AS postings, count(*) / sum(count(*)) OVER (PARTITION BY city_query) AS share
    FROM unique_postings
    WHERE company IS NOT NULL
    GROUP BY city_query, company
)
GROUP BY city_query
