WITH uses AS (
    SELECT DISTINCT posting_id, pulled_at, recent, posting_id IN (SELECT posting_id FROM posting_skills) AS tagged,
           lower(unnest(regexp_extract_all(description, '\pL+'))) AS word
    FROM unique_postings
)
SELECT word, count(*) AS posting_count, avg(tagged::INT) AS tagged_share, min(pulled_at) AS first_seen,
       count(*) FILTER (recent) AS recent_count
FROM uses
WHERE length(word) >= 3
  AND NOT EXISTS (
      SELECT 1 FROM skill_dictionary
      WHERE regexp_matches(regexp_replace(word, '[^a-z]', '_', 'g'), replace(pattern, '(?=', '(?:'), 'i')
  )
GROUP BY word
HAVING count(*) >= 5
