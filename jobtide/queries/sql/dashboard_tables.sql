WITH all_postings AS (
    SELECT posting_id, city_query, title_bucket, company, true AS given FROM unique_postings
    UNION ALL
    SELECT posting_id, city_query, title_bucket, company, false FROM ingested_postings
), all_tags AS (
    SELECT posting_id, skill, bool_or(given) AS given
    FROM (SELECT *, true AS given FROM posting_skills
          UNION ALL
          SELECT posting_id, unnest(skill_list), false FROM ingested_postings)
    GROUP BY ALL
), labelled AS (
    SELECT posting_id, given, 'skill' AS field, skill AS label FROM all_tags
    UNION ALL
    SELECT posting_id, given, unnest(['city_query', 'title_bucket', 'company']),
           unnest([city_query, title_bucket, company])
    FROM all_postings
)
SELECT stage, field, label, count(*) AS row_count
FROM (
    SELECT 'published' AS stage, * FROM labelled WHERE given
    UNION ALL
    SELECT 'ingested', * FROM labelled
    UNION ALL
    SELECT 'removed', * FROM labelled
    SEMI JOIN all_postings USING (posting_id)
    ANTI JOIN posting_removals USING (posting_id)
)
WHERE label IS NOT NULL
GROUP BY ALL
