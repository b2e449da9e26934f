FROM goodsale SEMI JOIN submit_example USING (sku_id)
