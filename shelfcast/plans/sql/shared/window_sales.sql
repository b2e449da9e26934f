-- The sales of the five weeks before the first training anchor.
SELECT day AS data_date, * EXCLUDE (day, data_date) FROM ${sales}
WHERE day >= DATE '2017-11-27' AND day < DATE '2018-01-01'
