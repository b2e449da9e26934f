WITH counts(table_name, total_rows, failed) AS (
    SELECT 'goodsale', count(*), MAP {
        'null_id': count(*) FILTER (goods_id IS NULL OR sku_id IS NULL),
        'bad_day': count(*) FILTER (day IS NULL),
        'repeated_row': count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM goodsale)),
        'bad_price': count(*) FILTER (goods_price IS NULL OR orginal_shop_price IS NULL),
        'bad_units': count(*) FILTER (goods_num IS NULL OR goods_num < 0)}
    FROM ${sales}
    UNION ALL
    SELECT 'goodsdaily', count(*), MAP {
        'null_id': count(*) FILTER (goods_id IS NULL),
        'bad_day': count(*) FILTER (day IS NULL),
        'repeated_row': count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM goodsdaily)),
        'bad_count': count(*) - count(*) FILTER (goods_click >= 0 AND cart_click >= 0
                                                 AND favorites_click >= 0 AND sales_uv >= 0)}
    FROM ${traffic}
    UNION ALL
    SELECT 'goods_promote', count(*), MAP {
        'null_id': count(*) FILTER (goods_id IS NULL),
        'bad_day': count(*) FILTER (first_day IS NULL OR last_day IS NULL),
        'repeated_row': count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM goods_promote)),
        'ends_before_start': count(*) FILTER (last_day < first_day)}
    FROM ${promotions}
    UNION ALL
    SELECT 'goodsinfo', count(*),
           MAP {'bad_season': count(*) - count(*) FILTER (goods_season BETWEEN 0 AND 4)}
    FROM goodsinfo
)
SELECT table_name, unnest(map_keys(failed)) AS check_name,
       unnest(map_values(failed)) AS failed_rows, total_rows
FROM counts
