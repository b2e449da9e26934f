WITH trials AS (
    SELECT sku_id, weeks,
           greatest(sum(goods_num) FILTER (anchor - day BETWEEN 1 AND 7 * weeks) / weeks, 0)
               AS average,
           coalesce(sum(goods_num) FILTER (day - anchor BETWEEN 38 AND 44), 0) AS actual,
           greatest(sum(goods_num) FILTER (DATE '2018-03-16' - day BETWEEN 1 AND 7 * weeks)
                    / weeks, 0)
               AS latest
    FROM ${listed_sales}, ${schedule_anchors}, unnest([1, 2, 4, 8]) AS t(weeks)
    WHERE phase = 'train'
    GROUP BY sku_id, weeks, anchor
)
SELECT sku_id, weeks AS window_weeks, sum((average - actual) ** 2) AS squared_error,
       any_value(latest) AS weekly_forecast
FROM trials GROUP BY sku_id, weeks
QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY squared_error, weeks DESC) = 1
