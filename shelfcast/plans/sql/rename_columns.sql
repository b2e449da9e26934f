WITH windows AS (SELECT DATE '2018-01-01' AS anchor, 5 AS weeks, false AS restricted)
SELECT anchor, sku_id, COLUMNS(* EXCLUDE (anchor, weeks, sku_id, has_sales)) AS '\0_window_size_5'
FROM ${feature_blocks}
