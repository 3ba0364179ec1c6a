WITH spellings AS (
    SELECT company, count(*) AS postings,
           array_to_string(regexp_extract_all(lower(company), '[\pL\p{Nd}]+'), ' ') AS words
    FROM unique_postings
    GROUP BY company
)
SELECT trim(regexp_replace(' ' || words, '( (pvt|private|ltd|limited|inc|llp))+$', '')) AS company_key,
       first(company ORDER BY postings DESC, company) AS display_name, count(*) AS spellings,
       sum(postings)::BIGINT AS posting_count
FROM spellings
GROUP BY company_key
HAVING company_key <> ''
