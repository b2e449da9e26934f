SELECT sku_id, anchor,
       coalesce(sum(goods_num) FILTER (day - anchor BETWEEN 38 AND 44), 0)::BIGINT AS label_units
FROM ${listed_sales}, (SELECT DISTINCT anchor FROM ${schedule_anchors})
GROUP BY sku_id, anchor
