WITH windows AS (SELECT DATE '2018-01-01' AS anchor, 5 AS weeks, false AS restricted)
SELECT * EXCLUDE (anchor, weeks, has_sales) FROM ${feature_blocks}
