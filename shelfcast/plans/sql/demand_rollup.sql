SELECT (3 - grouping(goods_season) - grouping(category_id) - grouping(month_start))::INT AS depth,
       goods_season, category_id, month_start, count(*) AS row_count,
       count(DISTINCT sku_id) AS sku_count, coalesce(sum(goods_num), 0)::BIGINT AS units,
       coalesce(sum(goods_num * goods_price::DECIMAL(38, 2)), 0) AS revenue
FROM (SELECT *, date_trunc('month', day)::DATE AS month_start FROM ${sales} WHERE day IS NOT NULL)
LEFT JOIN goodsinfo USING (goods_id)
GROUP BY ROLLUP (goods_season, category_id, month_start)
HAVING count(*) > 0
