-- Raw sales with their real day, or null, and with prices as money.
SELECT CASE WHEN data_date BETWEEN 10000101 AND 99991231
            THEN try_strptime(data_date::VARCHAR, '%Y%m%d')::DATE END AS day,
       data_date, goods_id, sku_id, goods_num,
       CASE WHEN regexp_full_match(paid, price_pattern)
            THEN try_cast(paid AS DECIMAL(18, 2)) END AS goods_price,
       CASE WHEN regexp_full_match(listed, price_pattern)
            THEN try_cast(listed AS DECIMAL(18, 2)) END AS orginal_shop_price
FROM (SELECT *, '[+-]?[0-9]{1,15}(\.[0-9]+)?' AS price_pattern,
             trim(replace(goods_price, ',', ''), ' ') AS paid,
             trim(replace(orginal_shop_price, ',', ''), ' ') AS listed
      FROM goodsale)
