SELECT data_date, goods_id, sku_id, goods_num, COLUMNS('_price')::VARCHAR FROM ${sales}
