SELECT *,
       CASE WHEN count(mse_before) OVER run = 5 THEN sum(mse_before) OVER run END AS total_before,
       CASE WHEN count(mse_after) OVER run = 5 THEN sum(mse_after) OVER run END AS total_after
FROM (SELECT run_id, horizon, count(forecast) AS n_scored,
             avg((forecast - actual) ** 2) AS mse_before,
             avg((if(forecast > cap, cap, forecast) - actual) ** 2) AS mse_after
      FROM ${saved_cells} LEFT JOIN ${envelopes} USING (sku_id) GROUP BY ALL)
WINDOW run AS (PARTITION BY run_id)
