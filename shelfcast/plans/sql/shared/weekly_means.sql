SELECT week_start, count(goods_num) AS n_rows, avg(goods_num) AS mean_units
FROM ${history_weeks} LEFT JOIN ${sales} ON day BETWEEN week_start AND week_start + 6
GROUP BY week_start
