WITH winners AS ${winning_updates}
SELECT * FROM goodsale ANTI JOIN winners USING (data_date, sku_id)
UNION ALL BY NAME
SELECT data_date, goods_id, sku_id, goods_num, goods_price, orginal_shop_price
FROM winners WHERE change_kind = 'upsert'
