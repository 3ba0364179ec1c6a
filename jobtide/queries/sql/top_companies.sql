SELECT company, count(*) AS posting_count, (row_number() OVER (ORDER BY count(*) DESC, company))::INT AS place
FROM unique_postings
WHERE company IS NOT NULL
GROUP BY company
QUALIFY place <= 10
