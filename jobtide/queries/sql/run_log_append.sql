SELECT * FROM new_log_rows
