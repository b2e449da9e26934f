SELECT sku_id, avg(value) AS sku_week_mean, stddev_samp(value) AS sku_week_std,
       avg(value) + 2 * stddev_samp(value) AS cap
FROM (SELECT sku_id, unnest([mean_units, std_units]) AS value FROM ${filled_weekly_stats})
GROUP BY sku_id
