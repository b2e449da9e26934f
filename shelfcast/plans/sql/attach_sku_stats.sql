SELECT sku_id, * EXCLUDE (sku_id) FROM saved_forecasts LEFT JOIN ${envelopes} USING (sku_id)
