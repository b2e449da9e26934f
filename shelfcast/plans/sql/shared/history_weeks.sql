SELECT week::INT AS week, DATE '2017-03-01' + 7 * (week::INT - 1) AS week_start
FROM range(1, 56) AS t(week)
