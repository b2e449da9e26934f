WITH sold AS (FROM ${sales} WHERE day IS NOT NULL),
offers AS (
    SELECT goods_id, day, count(*) AS active, min(promote_price) AS best_offer
    FROM (SELECT DISTINCT goods_id, day FROM sold) JOIN ${promotions} USING (goods_id)
    WHERE day BETWEEN first_day AND last_day
    GROUP BY ALL
)
SELECT day AS data_date, goods_id, sku_id, goods_num, goods_price,
       coalesce(active, 0) AS active_promotions, best_offer,
       goods_price > best_offer AS paid_above_offer
FROM sold LEFT JOIN offers USING (goods_id, day)
