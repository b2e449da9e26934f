-- The 26 features of every listed SKU in each of the caller's windows(anchor, weeks, restricted).
WITH sold AS (
    SELECT * FROM windows JOIN ${sales} ON day >= anchor - 7 * weeks AND day < anchor
    WHERE sku_id IS NOT NULL AND (NOT restricted OR sku_id IN (SELECT sku_id FROM submit_example))
), own AS (
    SELECT anchor, weeks, sku_id, min(goods_id) AS goods_id, count(*) AS n_rows,
           avg(goods_num) AS mean_units, avg(goods_price) AS paid,
           avg(orginal_shop_price) AS listed, sum(goods_num) AS units
    FROM sold GROUP BY ALL
), family AS (
    SELECT anchor, weeks, goods_id, sum(goods_num) AS goods_units FROM sold GROUP BY ALL
), offers AS (
    SELECT anchor, weeks, goods_id, avg(promote_price) AS offer, avg(shop_price) AS usual
    FROM windows JOIN ${promotions} ON first_day >= anchor - 7 * weeks AND last_day < anchor
    WHERE NOT restricted OR goods_id IN ${listed_goods}
    GROUP BY ALL
), visits AS (
    SELECT anchor, weeks, goods_id, coalesce(sum(goods_click), 0) AS page,
           coalesce(sum(cart_click), 0) AS cart, coalesce(sum(favorites_click), 0) AS favourite,
           sum(sales_uv) AS buyers
    FROM windows JOIN ${traffic} ON day >= anchor - 7 * weeks AND day < anchor
    WHERE NOT restricted OR goods_id IN ${listed_goods}
    GROUP BY ALL
), seasons AS (
    SELECT anchor, weeks, goods_id, goods_season FROM windows, goodsinfo
    WHERE NOT restricted OR goods_id IN ${listed_goods}
), blocks AS (
    SELECT anchor, weeks, sku_id, n_rows IS NOT NULL AS has_sales,
           mean_units AS goods_num_mean, paid AS goods_price_mean,
           listed AS orginal_shop_price_mean,
           paid / nullif(listed + 0.001, 0) AS sku_discount,
           units AS sku_num, goods_units AS goods_num,
           units / nullif(goods_units, 0) AS sku_sale_percent_in_goods,
           offer AS promote_price_mean, offer / nullif(usual + 0.001, 0) AS promote_discount_mean,
           page AS goods_click, cart AS cart_click, favourite AS favorites_click,
           buyers AS sales_uv,
           page + cart + favourite AS total_click,
           page / nullif(total_click, 0) AS goods_click_percent,
           cart / nullif(total_click, 0) AS goods_cart_click_percent,
           favourite / nullif(total_click, 0) AS goods_fav_click_percent,
           page / nullif(buyers, 0) AS goods_click_per_uv,
           cart / nullif(buyers, 0) AS goods_cart_click_per_uv,
           favourite / nullif(buyers, 0) AS goods_fav_click_per_uv,
           goods_units / nullif(buyers, 0) AS goods_num_per_uv,
           goods_season = 0 AS season_0, goods_season = 1 AS season_1, goods_season = 2 AS season_2,
           goods_season = 3 AS season_3, goods_season = 4 AS season_4
    FROM (SELECT anchor, weeks, sku_id FROM windows, submit_example)
    LEFT JOIN own USING (anchor, weeks, sku_id)
    LEFT JOIN family USING (anchor, weeks, goods_id)
    LEFT JOIN offers USING (anchor, weeks, goods_id)
    LEFT JOIN visits USING (anchor, weeks, goods_id)
    LEFT JOIN seasons USING (anchor, weeks, goods_id)
)
SELECT anchor, weeks, sku_id, has_sales,
       coalesce(COLUMNS(* EXCLUDE (anchor, weeks, sku_id, has_sales))::DOUBLE, 0)
FROM blocks
