SELECT DISTINCT *, try_strptime(data_date::VARCHAR, '%Y%m%d')::DATE AS day
FROM goodsale_updates
WHERE change_kind IN ('upsert', 'delete') AND sku_id IS NOT NULL
  AND data_date BETWEEN 10000101 AND 99991231 AND day IS NOT NULL
