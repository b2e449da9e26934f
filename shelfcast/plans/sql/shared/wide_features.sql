-- The blocks of the caller's windows side by side.
WITH blocks AS (SELECT * EXCLUDE (has_sales) FROM ${feature_blocks})
SELECT *
FROM (SELECT anchor, sku_id, COLUMNS(* EXCLUDE (anchor, weeks, sku_id)) AS '\0_window_size_5'
      FROM blocks WHERE weeks = 5)
JOIN (SELECT anchor, sku_id, COLUMNS(* EXCLUDE (anchor, weeks, sku_id)) AS '\0_window_size_6'
      FROM blocks WHERE weeks = 6) USING (anchor, sku_id)
JOIN (SELECT anchor, sku_id, COLUMNS(* EXCLUDE (anchor, weeks, sku_id)) AS '\0_window_size_7'
      FROM blocks WHERE weeks = 7) USING (anchor, sku_id)
JOIN (SELECT anchor, sku_id, COLUMNS(* EXCLUDE (anchor, weeks, sku_id)) AS '\0_window_size_8'
      FROM blocks WHERE weeks = 8) USING (anchor, sku_id)
