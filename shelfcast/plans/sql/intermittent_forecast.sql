WITH selling AS (
    SELECT sku_id, day, sum(goods_num)::DOUBLE AS units,
           (day - lag(day, 1, DATE '2017-02-28') OVER (PARTITION BY sku_id ORDER BY day))::DOUBLE
               AS wait
    FROM ${sales} WHERE day >= DATE '2017-03-01' AND day < DATE '2018-03-16'
    GROUP BY sku_id, day HAVING sum(goods_num) > 0
)
SELECT sku_id, count(day) AS selling_days,
       list_reduce(list(units ORDER BY day), lambda level, x: 0.9 * level + 0.1 * x)
           AS smoothed_size,
       list_reduce(list(wait ORDER BY day), lambda level, x: 0.9 * level + 0.1 * x)
           AS smoothed_wait,
       coalesce(7 * smoothed_size / smoothed_wait, 0) AS weekly_forecast
FROM submit_example LEFT JOIN selling USING (sku_id)
GROUP BY sku_id
