SELECT day AS data_date, count(*) AS count, week, week_start
FROM ${sales} JOIN ${history_weeks} ON day BETWEEN week_start AND week_start + 6
GROUP BY day, week, week_start
