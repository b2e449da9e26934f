SELECT sku_id, weeks::INT AS window_weeks,
       coalesce(sum(goods_num) FILTER (DATE '2018-03-16' - day BETWEEN 1 AND 7 * weeks), 0)::BIGINT
           AS window_units,
       greatest(window_units / weeks, 0) AS weekly_forecast
FROM ${listed_sales}, range(5, 9) AS t(weeks)
GROUP BY sku_id, weeks
