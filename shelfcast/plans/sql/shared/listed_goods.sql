-- The goods of the listed SKUs.
SELECT goods_id FROM goods_sku_relation WHERE sku_id IN (SELECT sku_id FROM submit_example)
