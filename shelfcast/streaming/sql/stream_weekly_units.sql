SELECT sku_id, day - (isodow(day)::INT + 4) % 7 AS week_start, count(*) AS row_count,
       coalesce(sum(goods_num), 0)::BIGINT AS units
FROM ${listed_sales} WHERE day IS NOT NULL
GROUP BY 1, 2
