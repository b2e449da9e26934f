-- Labels and normalised features at the caller's anchors(phase, horizon, anchor).
WITH windows AS (
    SELECT DISTINCT anchor, weeks::INT AS weeks, true AS restricted
    FROM anchors, range(5, 9) AS t(weeks)
), measured AS (
    SELECT *, sqrt(list_sum([x * x FOR x IN list_value(*COLUMNS('_window_size_'))])) AS length
    FROM ${wide_features}
), labels AS (
    SELECT phase, anchor, sku_id, sum(goods_num) AS units
    FROM anchors JOIN ${sales} ON day >= anchor + 38 AND day < anchor + 45
    GROUP BY ALL
)
SELECT phase, horizon, sku_id, anchor, coalesce(units, 0)::BIGINT AS label_units,
       coalesce(COLUMNS('_window_size_') / nullif(length, 0), 0)
FROM anchors JOIN measured USING (anchor) LEFT JOIN labels USING (phase, anchor, sku_id)
