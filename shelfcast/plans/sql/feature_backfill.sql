WITH windows AS (
    SELECT DATE '2017-04-10' + 7 * n::INT AS anchor, 5 AS weeks, false AS restricted
    FROM range(61) AS t(n)
)
SELECT * EXCLUDE (weeks, has_sales) FROM ${feature_blocks} WHERE has_sales
