-- Units of every listed SKU in every week of the history.
SELECT u.sku_id, w.week, w.week_start, coalesce(sum(s.goods_num), 0)::BIGINT AS units
FROM (submit_example AS u JOIN ${history_weeks} AS w ON true)
LEFT JOIN ${sales} AS s ON s.sku_id = u.sku_id AND s.day BETWEEN w.week_start AND w.week_start + 6
GROUP BY ALL
