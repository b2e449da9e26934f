SELECT goods_id, sku_id, coalesce(sum(goods_num), 0)::BIGINT AS units
FROM ${window_sales} WHERE goods_id IS NOT NULL AND sku_id IS NOT NULL
GROUP BY goods_id, ROLLUP (sku_id)
