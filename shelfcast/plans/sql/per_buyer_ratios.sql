SELECT goods_id, coalesce(goods_click / nullif(sales_uv, 0), 0) AS goods_click_per_uv,
       coalesce(cart_click / nullif(sales_uv, 0), 0) AS goods_cart_click_per_uv,
       coalesce(favorites_click / nullif(sales_uv, 0), 0) AS goods_fav_click_per_uv,
       coalesce(units / nullif(sales_uv, 0), 0) AS goods_num_per_uv
FROM ${window_traffic}
LEFT JOIN (SELECT goods_id, sum(goods_num) AS units
           FROM ${window_sales} WHERE sku_id IS NOT NULL GROUP BY goods_id) USING (goods_id)
