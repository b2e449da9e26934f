SELECT run_id, sku_id, cap, weeks[1] AS week1, weeks[2] AS week2, weeks[3] AS week3,
       weeks[4] AS week4, weeks[5] AS week5
FROM (SELECT run_id, sku_id, cap,
             [CASE WHEN isnan(x) THEN NULL WHEN x > cap THEN cap WHEN isfinite(x) THEN x END
              FOR x IN [week1, week2, week3, week4, week5]] AS weeks
      FROM saved_forecasts LEFT JOIN ${envelopes} USING (sku_id))
