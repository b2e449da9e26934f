WITH cells AS (
    SELECT n::INT + 1 AS horizon, DATE '2018-05-01' + 7 * n::INT AS week_start,
           coalesce(sum(goods_num) FILTER (day - DATE '2018-05-01' - 7 * n BETWEEN 0 AND 6), 0)
               AS actual,
           coalesce(sum(goods_num) FILTER (day - DATE '2017-05-01' - 7 * n BETWEEN 0 AND 6), 0)
               AS forecast
    FROM ${listed_sales}, range(5) AS t(n)
    GROUP BY n, sku_id
)
SELECT *, sum(mse) OVER () AS total_mse
FROM (SELECT horizon, week_start, sum(actual)::BIGINT AS actual_units,
             sum(forecast)::BIGINT AS forecast_units, avg((forecast - actual) ** 2) AS mse
      FROM cells GROUP BY ALL)
