SELECT to_timestamp(floor(epoch(landed_at) / 900) * 900) AS window_start, title_bucket, count(*) AS page_count,
       count(*) - count(content) AS failed_pages, sum(len(results))::BIGINT AS result_count
FROM landed_pages
GROUP BY ALL
