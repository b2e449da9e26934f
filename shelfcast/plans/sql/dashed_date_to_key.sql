SELECT goods_id, shop_price, promote_price, left(replace(COLUMNS('_time'), '-', ''), 8)
FROM goods_promote
