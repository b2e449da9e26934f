WITH selling_days AS (
    SELECT sku_id, day FROM ${sales} JOIN submit_example USING (sku_id)
    WHERE day IS NOT NULL GROUP BY ALL HAVING sum(goods_num) > 0
), gaps AS (
    SELECT sku_id, day + 1 AS gap_start,
           lead(day) OVER (PARTITION BY sku_id ORDER BY day) - 1 AS gap_end
    FROM selling_days
)
SELECT sku_id, gap_start, gap_end, (gap_end - gap_start + 1)::INT AS gap_days,
       coalesce(sum(goods_click), 0)::BIGINT AS gap_clicks
FROM gaps
LEFT JOIN goods_sku_relation AS r USING (sku_id)
LEFT JOIN ${traffic} AS t ON t.goods_id = r.goods_id AND t.day BETWEEN gap_start AND gap_end
WHERE gap_days >= 14
GROUP BY ALL
