SELECT goods_id, day AS data_date, units, buyers,
       CASE WHEN units > 0 AND buyers IS NULL THEN 'no_traffic'
            WHEN buyers > 0 AND units IS NULL THEN 'no_sales'
            WHEN units > 0 AND buyers = 0 THEN 'no_buyers'
            WHEN buyers > 0 AND buyers > units THEN 'more_buyers_than_units' END AS problem
FROM (SELECT goods_id, day, coalesce(sum(goods_num), 0)::BIGINT AS units FROM ${sales} GROUP BY ALL)
FULL JOIN (SELECT goods_id, day, coalesce(sum(sales_uv), 0)::BIGINT AS buyers
           FROM ${traffic} GROUP BY ALL) USING (goods_id, day)
WHERE goods_id IS NOT NULL AND day IS NOT NULL AND problem IS NOT NULL
