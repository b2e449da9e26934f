SELECT run_id, horizon, count(forecast) AS n_scored,
       count(*) FILTER (actual > forecast) AS n_exceeded, avg((forecast - actual) ** 2) AS mse
FROM ${saved_cells} GROUP BY ALL
