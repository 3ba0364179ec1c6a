WITH counts AS (
    SELECT skill, count(*) FILTER (recent) AS recent_count, count(*) FILTER (NOT recent) AS earlier_count,
           (SELECT nullif(count(*), 0) FROM unique_postings WHERE recent) AS r,
           (SELECT nullif(count(*), 0) FROM unique_postings WHERE NOT recent) AS e,
           count(*) / (SELECT count(*) FROM unique_postings) AS p
    FROM stored_tags
    GROUP BY skill
)
SELECT skill, recent_count, earlier_count, recent_count / r AS recent_share, earlier_count / e AS earlier_share,
       (recent_share - earlier_share) / nullif(sqrt(p * (1 - p) * (1 / r + 1 / e)), 0) AS z_score,
       CASE WHEN z_score > 1.96 THEN 'rising' WHEN z_score < -1.96 THEN 'falling' ELSE 'steady' END AS direction
FROM counts
