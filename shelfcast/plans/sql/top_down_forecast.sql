WITH members AS (
    SELECT sku_id, coalesce('goods ' || r.goods_id, 'sku ' || sku_id) AS family,
           greatest(sum(goods_num) FILTER (DATE '2018-03-16' - day BETWEEN 1 AND 56), 0) AS weight,
           sum(goods_num) FILTER (day - DATE '2017-05-01' BETWEEN 0 AND 6) AS week1,
           sum(goods_num) FILTER (day - DATE '2017-05-08' BETWEEN 0 AND 6) AS week2,
           sum(goods_num) FILTER (day - DATE '2017-05-15' BETWEEN 0 AND 6) AS week3,
           sum(goods_num) FILTER (day - DATE '2017-05-22' BETWEEN 0 AND 6) AS week4,
           sum(goods_num) FILTER (day - DATE '2017-05-29' BETWEEN 0 AND 6) AS week5
    FROM submit_example FULL JOIN goods_sku_relation AS r USING (sku_id)
    LEFT JOIN ${sales} USING (sku_id)
    GROUP BY 1, 2
)
SELECT sku_id,
       coalesce(weight / nullif(sum(weight) OVER whole, 0), 1 / count(*) OVER whole) AS sku_share,
       sku_share * greatest(sum(COLUMNS('^week')) OVER whole, 0)
FROM members
WINDOW whole AS (PARTITION BY family)
QUALIFY sku_id IN (SELECT sku_id FROM submit_example)
