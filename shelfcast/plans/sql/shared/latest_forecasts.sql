FROM saved_forecasts QUALIFY run_id = max(run_id) OVER (PARTITION BY sku_id)
