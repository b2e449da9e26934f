SELECT day AS data_date, * EXCLUDE (day, data_date) FROM ${sales}
WHERE day BETWEEN DATE '2017-03-01' AND DATE '2018-03-31'
