SELECT sku_id,
       coalesce(avg(goods_price) / nullif(avg(orginal_shop_price) + 0.001, 0), 0) AS sku_discount
FROM ${window_sales} WHERE sku_id IS NOT NULL GROUP BY sku_id
