SELECT sku_id, run_id, horizon, forecast, actual FROM ${saved_cells} WHERE forecast IS NOT NULL
