SELECT category_id, count(*) AS n_rows, count(DISTINCT sku_id) AS n_skus,
       CASE WHEN sum(x * x) >= 0.000001 THEN round(sum(x * y) / sum(x * x), 9) END AS elasticity
FROM (SELECT sku_id, ln(goods_price) - avg(ln(goods_price)) OVER (PARTITION BY sku_id) AS x,
             ln(goods_num) - avg(ln(goods_num)) OVER (PARTITION BY sku_id) AS y
      FROM ${sales} WHERE sku_id IS NOT NULL AND goods_num > 0 AND goods_price > 0)
LEFT JOIN goods_sku_relation USING (sku_id) LEFT JOIN goodsinfo USING (goods_id)
GROUP BY category_id
