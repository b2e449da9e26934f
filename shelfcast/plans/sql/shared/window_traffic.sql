-- Traffic per goods in the five weeks before the first training anchor.
SELECT goods_id, coalesce(sum(COLUMNS('_click|_uv')), 0)::BIGINT FROM ${traffic}
WHERE goods_id IS NOT NULL AND day >= DATE '2017-11-27' AND day < DATE '2018-01-01'
GROUP BY goods_id
