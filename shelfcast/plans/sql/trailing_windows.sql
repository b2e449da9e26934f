SELECT anchor, sku_id,
       coalesce(sum(goods_num) FILTER (anchor - day <= 35), 0)::BIGINT AS units_window_size_5,
       coalesce(sum(goods_num) FILTER (anchor - day <= 42), 0)::BIGINT AS units_window_size_6,
       coalesce(sum(goods_num) FILTER (anchor - day <= 49), 0)::BIGINT AS units_window_size_7,
       coalesce(sum(goods_num), 0)::BIGINT AS units_window_size_8
FROM (SELECT DISTINCT anchor FROM ${schedule_anchors})
JOIN ${sales} ON anchor - day BETWEEN 1 AND 56
WHERE sku_id IS NOT NULL
GROUP BY anchor, sku_id
