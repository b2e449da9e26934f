SELECT sku_id, week_start, count(*) AS n_rows, avg(goods_num) AS mean_units,
       coalesce(stddev_samp(goods_num), 0) AS std_units
FROM ${history_weeks} JOIN ${sales} ON day BETWEEN week_start AND week_start + 6
WHERE sku_id IS NOT NULL AND goods_num IS NOT NULL
GROUP BY ALL
