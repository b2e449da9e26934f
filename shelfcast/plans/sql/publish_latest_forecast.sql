SELECT sku_id, run_id, week1, week2, week3, week4, week5
FROM saved_forecasts
WHERE isfinite(COLUMNS('^week')) AND COLUMNS('^week') >= 0
QUALIFY run_id = max(run_id) OVER (PARTITION BY sku_id)
