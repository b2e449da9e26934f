SELECT *, sum(sku_num) OVER (PARTITION BY goods_id)::BIGINT AS goods_num
FROM (SELECT goods_id, sku_id, coalesce(sum(goods_num), 0)::BIGINT AS sku_num
      FROM ${window_sales} WHERE goods_id IS NOT NULL AND sku_id IS NOT NULL GROUP BY ALL)
