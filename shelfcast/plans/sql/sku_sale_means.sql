SELECT sku_id, avg(goods_num) AS goods_num_mean, avg(goods_price) AS goods_price_mean,
       avg(orginal_shop_price) AS orginal_shop_price_mean
FROM ${window_sales} WHERE sku_id IS NOT NULL GROUP BY sku_id
