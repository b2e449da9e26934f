SELECT first_day::DATE AS month_start, count(goods_num) AS n_rows, avg(goods_num) AS mean_units,
       var_pop(goods_num) AS var_units
FROM range(DATE '2017-03-01', DATE '2018-04-01', INTERVAL 1 MONTH) AS t(first_day)
LEFT JOIN ${sales} ON date_trunc('month', day) = first_day
GROUP BY ALL
