SELECT pulled_at AS run_timestamp,
       (SELECT count(*) FROM grid) AS combinations_queried,
       coalesce(sum(fetched), 0)::BIGINT AS postings_fetched,
       coalesce(sum(new_inserts), 0)::BIGINT AS new_inserts,
       coalesce(sum(duplicates), 0)::BIGINT AS skipped_duplicates,
       (coalesce(sum(malformed), 0) + (SELECT count(*) FROM grid) - count(calls))::BIGINT AS malformed_skipped,
       coalesce(sum(calls), 0)::BIGINT AS actual_api_calls,
       count(*) FILTER (cap_hit) AS pagination_warnings
FROM (SELECT DISTINCT pulled_at FROM search_pages)
LEFT JOIN counted_searches USING (pulled_at)
GROUP BY pulled_at
