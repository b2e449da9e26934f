WITH raw_lines AS (FROM goodsale_csv)
SELECT file_name, fields[1] AS data_date, fields[2] AS goods_id, fields[3] AS sku_id,
       fields[4] AS goods_num, fields[5] AS goods_price, fields[6] AS orginal_shop_price
FROM ${split_lines} WHERE NOT is_header
