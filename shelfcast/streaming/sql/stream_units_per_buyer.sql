SELECT goods_id, week_start, coalesce(sold, 0)::BIGINT AS units, coalesce(sales_uv, 0) AS buyers,
       coalesce(units / nullif(buyers, 0), 0) AS units_per_buyer
FROM (SELECT goods_id, day - (isodow(day)::INT + 4) % 7 AS week_start, sum(goods_num) AS sold
      FROM ${sales} WHERE goods_id IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2)
FULL JOIN ${weekly_traffic} USING (goods_id, week_start)
