FROM submit_example LEFT JOIN ${latest_forecasts} USING (sku_id)
