SELECT data_date, count(*) AS count, day, strftime(day, '%Y%m%d')::INT AS day_key
FROM ${sales} GROUP BY data_date, day
