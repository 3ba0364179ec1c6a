SELECT * FROM unstored_records QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY pulled_at, seq) = 1
