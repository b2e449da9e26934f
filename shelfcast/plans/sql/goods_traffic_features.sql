SELECT *, goods_click + cart_click + favorites_click AS total_click,
       coalesce(goods_click / nullif(total_click, 0), 0) AS goods_click_percent,
       coalesce(cart_click / nullif(total_click, 0), 0) AS goods_cart_click_percent,
       coalesce(favorites_click / nullif(total_click, 0), 0) AS goods_fav_click_percent,
       coalesce(goods_click / nullif(sales_uv, 0), 0) AS goods_click_per_uv,
       coalesce(cart_click / nullif(sales_uv, 0), 0) AS goods_cart_click_per_uv,
       coalesce(favorites_click / nullif(sales_uv, 0), 0) AS goods_fav_click_per_uv
FROM ${weekly_traffic}
