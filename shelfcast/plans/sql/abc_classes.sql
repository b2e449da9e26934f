WITH ranked AS (
    SELECT *, row_number() OVER ranking AS revenue_rank, sum(revenue) OVER ranking AS running,
           sum(revenue) OVER () AS whole
    FROM (SELECT sku_id, sum(goods_num * goods_price::DECIMAL(38, 2)) AS revenue
          FROM ${sales} WHERE sku_id IS NOT NULL GROUP BY sku_id HAVING revenue > 0)
    WINDOW ranking AS (ORDER BY revenue DESC, sku_id)
)
SELECT sku_id, revenue, revenue_rank, running::DOUBLE / whole::DOUBLE AS cumulative_share,
       CASE WHEN 100 * (running - revenue) < 80 * whole THEN 'A'
            WHEN 100 * (running - revenue) < 95 * whole THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
