SELECT *, count(*) OVER (PARTITION BY data_date, sku_id) AS n_updates
FROM ${usable_updates}
QUALIFY row_number() OVER (PARTITION BY data_date, sku_id
                           ORDER BY received_at DESC, update_id DESC) = 1
