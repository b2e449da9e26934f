SELECT sku_id, ordered[28] AS p50_units, ordered[44] AS p80_units, ordered[53] AS p95_units,
       ordered[55] AS max_units
FROM (SELECT sku_id, list(units ORDER BY units) AS ordered FROM ${weekly_series} GROUP BY sku_id)
