SELECT * RENAME (first_day AS promote_start_time, last_day AS promote_end_time) FROM ${promotions}
WHERE first_day >= DATE '2017-11-27' AND last_day < DATE '2018-01-01'
