WITH sold AS (
    SELECT goods_id, day, sum(goods_num) AS units FROM ${sales}
    WHERE goods_id IS NOT NULL AND day >= DATE '2017-03-01' AND day < DATE '2018-03-21'
    GROUP BY ALL
), days AS (
    SELECT *, EXISTS (FROM ${promotions} AS p
                      WHERE p.goods_id = span.goods_id AND day BETWEEN first_day AND last_day)
                          AS promoted
    FROM (SELECT goods_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
          FROM sold GROUP BY goods_id) AS span
)
SELECT goods_id, count(*) FILTER (promoted) AS promo_days,
       count(*) FILTER (NOT promoted) AS plain_days,
       coalesce(sum(units) FILTER (promoted), 0)::BIGINT AS promo_units,
       coalesce(sum(units) FILTER (NOT promoted), 0)::BIGINT AS plain_units,
       (promo_units / nullif(promo_days, 0)) / nullif(plain_units / nullif(plain_days, 0), 0)
           AS uplift
FROM days LEFT JOIN sold USING (goods_id, day)
GROUP BY goods_id
