SELECT sku_id, count(goods_num) AS n_rows, coalesce(avg(goods_num), 0) AS sku_mean,
       coalesce(stddev_samp(goods_num), 0) AS sku_std
FROM goodsale WHERE sku_id IS NOT NULL GROUP BY sku_id
