SELECT *, sum(sku_num) OVER (PARTITION BY month_start, goods_id)::BIGINT AS goods_num,
       coalesce(sku_num / nullif(goods_num, 0), 0) AS sku_sale_percent_in_goods
FROM (SELECT date_trunc('month', day)::DATE AS month_start, goods_id, sku_id,
             coalesce(sum(goods_num), 0)::BIGINT AS sku_num
      FROM ${sales}
      WHERE day IS NOT NULL AND goods_id IS NOT NULL AND sku_id IS NOT NULL
      GROUP BY ALL)
