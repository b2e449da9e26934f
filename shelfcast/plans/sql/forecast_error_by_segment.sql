SELECT run_id, goods_season, category_id, count(*) AS n_cells, sum(actual)::BIGINT AS actual_units,
       sum(forecast) AS forecast_units, avg((forecast - actual) ** 2) AS mse,
       avg(abs(forecast - actual)) AS mae,
       sum(abs(forecast - actual)) / nullif(sum(abs(actual)), 0) AS wape
FROM ${saved_cells} LEFT JOIN goods_sku_relation USING (sku_id) LEFT JOIN goodsinfo USING (goods_id)
WHERE forecast IS NOT NULL
GROUP BY 1, 2, 3
