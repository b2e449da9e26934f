SELECT run_id,
       row_number() OVER (PARTITION BY run_id ORDER BY squared_error DESC, sku_id)::INT
           AS error_rank,
       sku_id, squared_error,
       squared_error / nullif(sum(squared_error) OVER (PARTITION BY run_id), 0) AS error_share
FROM (SELECT run_id, sku_id, round(sum((forecast - actual) ** 2), 6) AS squared_error
      FROM ${saved_cells} WHERE forecast IS NOT NULL GROUP BY ALL)
QUALIFY error_rank <= 100
