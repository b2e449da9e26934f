SELECT * EXCLUDE (run_id) FROM ${latest_forecasts}
