WITH raw_lines AS (FROM goodsale_csv)
SELECT file_name, try_strptime(fields[1], '%Y%m%d')::DATE AS data_date,
       fields[2] AS goods_id, fields[3] AS sku_id,
       CASE WHEN regexp_full_match(fields[4], '[+-]?[0-9]{1,18}')
            THEN try_cast(fields[4] AS BIGINT) END AS goods_num,
       prices[1] AS goods_price, prices[2] AS orginal_shop_price
FROM (SELECT *, [CASE WHEN regexp_full_match(p, '[+-]?[0-9]{1,15}(\.[0-9]+)?')
                      THEN try_cast(p AS DECIMAL(18, 2)) END
                 FOR p IN [trim(replace(f, ',', ''), ' ') FOR f IN fields[5:6]]] AS prices
      FROM ${split_lines})
WHERE NOT is_header AND len(fields) >= 6
  AND regexp_full_match(fields[1], '[1-9][0-9]{7}') AND data_date IS NOT NULL
