FROM submit_example
LEFT JOIN (SELECT sku_id, coalesce(sum(goods_num), 0)::BIGINT AS units
           FROM ${window_sales} GROUP BY sku_id) USING (sku_id)
