SELECT DISTINCT * FROM raw_results
