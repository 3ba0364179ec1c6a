SELECT pulled_at AS run_timestamp, seq, title_bucket, city_query, payload AS record,
       CASE WHEN json_type(payload) = 'OBJECT'
            THEN coalesce(array_to_string(list_sort(json_keys(payload)), ','), '')
       END AS field_names
FROM fetched_results
