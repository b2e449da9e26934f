SELECT goods_id, count(*) AS n_promotions, coalesce(avg(promote_price), 0) AS promote_price_mean,
       coalesce(avg(shop_price), 0) AS shop_price_mean,
       coalesce(avg(promote_price) / nullif(avg(shop_price) + 0.001, 0), 0) AS promote_discount_mean
FROM ${promotions}
WHERE goods_id IS NOT NULL AND first_day >= DATE '2017-11-27' AND last_day < DATE '2018-01-01'
GROUP BY goods_id
