SELECT run_id, sku_id, CASE WHEN isfinite(COLUMNS('^week')) THEN COLUMNS('^week') ELSE 0 END
FROM saved_forecasts
