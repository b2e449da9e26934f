WITH both_versions AS (
    SELECT sku_id, data_date, goods_num AS old_units, 0 AS new_units FROM goodsale
    UNION ALL
    SELECT sku_id, data_date, 0, goods_num FROM ${merged_sales}
)
SELECT sku_id, day - (isodow(day)::INT + 4) % 7 AS week_start,
       coalesce(sum(old_units), 0)::BIGINT AS units_before,
       coalesce(sum(new_units), 0)::BIGINT AS units_after
FROM (SELECT *, try_strptime(data_date::VARCHAR, '%Y%m%d')::DATE AS day FROM both_versions)
WHERE sku_id IS NOT NULL AND day IS NOT NULL AND data_date BETWEEN 10000101 AND 99991231
GROUP BY 1, 2 HAVING units_before <> units_after
