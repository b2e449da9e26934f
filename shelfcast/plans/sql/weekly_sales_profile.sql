SELECT *, count(mean_units) OVER () AS weeks_used, avg(mean_units) OVER () AS mean_of_weekly_means
FROM ${weekly_means}
