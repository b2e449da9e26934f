SELECT run_id, multiplier, sum(lowered)::BIGINT AS n_capped,
       CASE WHEN count(mse) = 5 THEN sum(mse) END AS total_mse
FROM (SELECT run_id, multiplier, horizon, count(*) FILTER (forecast > ceiling) AS lowered,
             avg((if(forecast > ceiling, ceiling, forecast) - actual) ** 2) AS mse
      FROM (SELECT *, sku_week_mean + multiplier * sku_week_std AS ceiling
            FROM ${saved_cells} LEFT JOIN ${envelopes} USING (sku_id),
                 unnest([1, 2, 3, 5, 10, 20]) AS t(multiplier))
      GROUP BY ALL)
GROUP BY 1, 2
