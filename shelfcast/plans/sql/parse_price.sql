SELECT goods_price, count(*) AS count,
       try_cast(regexp_extract(replace(goods_price, ',', ''),
                               '^ *([+-]?[0-9]{1,15}(\.[0-9]+)?) *$', 1) AS DECIMAL(18, 2)) AS price
FROM goodsale GROUP BY goods_price
