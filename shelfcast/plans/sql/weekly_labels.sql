SELECT sku_id, week_start + 7 AS week_end, units AS goods_num FROM ${weekly_series}
