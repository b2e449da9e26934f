WITH kept(table_name, day, amount) AS (
    SELECT 'goodsale', day, goods_price::DECIMAL(38, 2)
    FROM ${sales} WHERE sku_id IN (SELECT sku_id FROM submit_example)
    UNION ALL
    SELECT 'goodsdaily', day, goods_click FROM ${traffic} WHERE goods_id IN ${listed_goods}
    UNION ALL
    SELECT 'goods_promote', first_day, promote_price
    FROM ${promotions} WHERE goods_id IN ${listed_goods} AND last_day IS NOT NULL
)
SELECT table_name, date_trunc('month', day)::DATE AS month_start, count(*) AS row_count,
       coalesce(sum(amount), 0) AS control_total
FROM kept WHERE day IS NOT NULL GROUP BY ALL
