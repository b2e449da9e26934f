SELECT sku_id, week_start, units, avg(units) OVER earlier AS prior_mean,
       stddev_samp(units) OVER earlier AS prior_std
FROM ${weekly_series}
WINDOW earlier AS (PARTITION BY sku_id ORDER BY week ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
QUALIFY week > 8 AND prior_mean > 0 AND units - (prior_mean + 2 * prior_std) > 0.000001
