SELECT goods_id, * EXCLUDE (goods_id, goods_title)
FROM goods_sku_relation
LEFT JOIN goodsinfo USING (goods_id) LEFT JOIN ${window_traffic} USING (goods_id)
