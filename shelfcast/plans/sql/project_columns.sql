SELECT sku_id, data_date, goods_num FROM goodsale
