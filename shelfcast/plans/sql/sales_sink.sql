SELECT * EXCLUDE (day) FROM ${sales} SEMI JOIN submit_example USING (sku_id)
