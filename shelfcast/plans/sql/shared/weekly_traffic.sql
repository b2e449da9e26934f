SELECT goods_id, day - (isodow(day)::INT + 4) % 7 AS week_start,
       coalesce(sum(COLUMNS('_click|_uv')), 0)::BIGINT
FROM ${traffic} WHERE goods_id IS NOT NULL AND day IS NOT NULL
GROUP BY 1, 2
