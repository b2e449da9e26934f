SELECT run_id, sku_id, CASE WHEN COLUMNS('^week') < 0 THEN 0 ELSE COLUMNS('^week') END
FROM saved_forecasts
