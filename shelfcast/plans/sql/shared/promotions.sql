-- Promotions with their first and last day, or null.
SELECT goods_id, shop_price, promote_price,
       CASE WHEN regexp_full_match(first_key, '[1-9][0-9]{7}')
            THEN try_strptime(first_key, '%Y%m%d')::DATE END AS first_day,
       CASE WHEN regexp_full_match(last_key, '[1-9][0-9]{7}')
            THEN try_strptime(last_key, '%Y%m%d')::DATE END AS last_day
FROM (SELECT *, left(replace(promote_start_time, '-', ''), 8) AS first_key,
             left(replace(promote_end_time, '-', ''), 8) AS last_key
      FROM goods_promote)
