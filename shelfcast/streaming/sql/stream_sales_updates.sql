SELECT day AS data_date, sku_id, update_id, change_kind, goods_num, n_updates
FROM ${winning_updates}
