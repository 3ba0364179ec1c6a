SELECT *, greatest(reported_total - fetched, 0) AS left_behind FROM successful_searches
