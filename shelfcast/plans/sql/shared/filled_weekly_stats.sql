-- Mean and deviation of row quantities for every listed SKU and week of the history.
SELECT u.sku_id, w.week_start, coalesce(avg(s.goods_num), 0) AS mean_units,
       coalesce(stddev_samp(s.goods_num), 0) AS std_units
FROM (submit_example AS u JOIN ${history_weeks} AS w ON true)
LEFT JOIN ${sales} AS s ON s.sku_id = u.sku_id AND s.day BETWEEN w.week_start AND w.week_start + 6
GROUP BY ALL
