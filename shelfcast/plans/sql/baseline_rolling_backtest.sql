WITH cells AS (
    SELECT anchor, coalesce(sum(goods_num) FILTER (day - anchor BETWEEN 38 AND 44), 0) AS actual,
           unnest(['zero', 'last_week', 'mean_5_weeks', 'mean_8_weeks', 'last_year']) AS rule_name,
           unnest([0,
                   sum(goods_num) FILTER (anchor - day BETWEEN 1 AND 7),
                   sum(goods_num) FILTER (anchor - day BETWEEN 1 AND 35) / 5,
                   sum(goods_num) FILTER (anchor - day BETWEEN 1 AND 56) / 8,
                   sum(goods_num) FILTER (day + 364 - anchor BETWEEN 38 AND 44)]) AS forecast
    FROM ${listed_sales}, (SELECT DATE '2018-01-22' + 7 * n::INT AS anchor FROM range(13) AS t(n))
    GROUP BY anchor, sku_id
)
SELECT anchor, rule_name, avg((greatest(forecast, 0) - actual) ** 2) AS mse,
       avg(abs(greatest(forecast, 0) - actual)) AS mae
FROM cells GROUP BY ALL
