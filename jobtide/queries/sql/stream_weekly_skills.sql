SELECT week_start, title_bucket, skill, count(*) AS new_postings FROM stored_tags GROUP BY ALL
