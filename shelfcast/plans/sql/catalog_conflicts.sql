WITH problems(sku_id, problem) AS (
    SELECT sku_id, 'several_goods' FROM goodsale GROUP BY sku_id HAVING count(DISTINCT goods_id) > 1
    UNION
    SELECT sku_id, 'other_goods' FROM goodsale AS s JOIN goods_sku_relation AS r USING (sku_id)
    WHERE s.goods_id <> r.goods_id
    UNION
    SELECT sku_id, 'no_goods'
    FROM (SELECT sku_id FROM goodsale UNION SELECT sku_id FROM submit_example)
    FULL JOIN goods_sku_relation USING (sku_id)
    WHERE goods_id IS NULL
    UNION
    SELECT sku_id, 'no_goods_info' FROM goods_sku_relation ANTI JOIN goodsinfo USING (goods_id)
    WHERE goods_id IS NOT NULL
)
SELECT *, sku_id IN (SELECT sku_id FROM submit_example) AS listed
FROM problems WHERE sku_id IS NOT NULL
