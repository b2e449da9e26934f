SELECT anchor, weeks AS window_weeks, goods_id, count(*) AS n_promotions,
       coalesce(avg(promote_price), 0) AS promote_price_mean,
       coalesce(avg(shop_price), 0) AS shop_price_mean,
       coalesce(avg(promote_price) / nullif(avg(shop_price) + 0.001, 0), 0) AS promote_discount_mean
FROM ${schedule_windows} JOIN ${promotions} ON first_day >= anchor - 7 * weeks AND last_day < anchor
WHERE goods_id IS NOT NULL
GROUP BY ALL
