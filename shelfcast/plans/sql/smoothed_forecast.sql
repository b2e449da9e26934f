WITH RECURSIVE series AS ${weekly_series},
states AS (
    SELECT sku_id, tenths / 10 AS alpha, week, units::DOUBLE AS level, 0::DOUBLE AS squared_error
    FROM series, range(1, 10) AS t(tenths) WHERE week = 1
    UNION ALL
    SELECT sku_id, alpha, series.week, level + alpha * (units - level),
           squared_error + (units - level) ** 2
    FROM states JOIN series USING (sku_id) WHERE series.week = states.week + 1
), best AS (
    FROM states WHERE week = 55
    QUALIFY squared_error <= 1.000000001 * min(squared_error) OVER (PARTITION BY sku_id)
)
SELECT sku_id, alpha, squared_error, greatest(level, 0) AS weekly_forecast
FROM best QUALIFY alpha = min(alpha) OVER (PARTITION BY sku_id)
