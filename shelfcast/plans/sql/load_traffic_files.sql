WITH raw_lines AS (FROM goodsdaily_csv),
lines AS ${split_lines},
bound AS (
    SELECT file_name,
           [line.fields[list_position(header.fields, name)]
            FOR name IN ['data_date', 'goods_id', 'goods_click', 'cart_click', 'favorites_click',
                         'sales_uv']] AS texts,
           [CASE WHEN regexp_full_match(t, '[+-]?[0-9]{1,18}') THEN try_cast(t AS BIGINT) END
            FOR t IN texts] AS counts
    FROM lines AS line JOIN lines AS header USING (file_name)
    WHERE header.is_header AND NOT line.is_header AND len(line.fields) = len(header.fields)
)
SELECT file_name, try_strptime(texts[1], '%Y%m%d')::DATE AS data_date, texts[2] AS goods_id,
       counts[3] AS goods_click, counts[4] AS cart_click, counts[5] AS favorites_click,
       counts[6] AS sales_uv
FROM bound
WHERE regexp_full_match(texts[1], '[1-9][0-9]{7}') AND data_date IS NOT NULL
