-- The sales of the listed SKUs, and a row of nulls for each that has none.
SELECT sku_id, day, goods_num FROM submit_example LEFT JOIN ${sales} USING (sku_id)
