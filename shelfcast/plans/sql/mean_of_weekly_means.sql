SELECT avg(mean_units) AS mean_of_weekly_means FROM ${weekly_means}
