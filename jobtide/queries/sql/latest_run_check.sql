SELECT * FROM latest_run_checks
