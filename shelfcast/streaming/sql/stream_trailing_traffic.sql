SELECT *, goods_click + cart_click + favorites_click AS total_click
FROM (SELECT goods_id, day + days_ahead::INT AS anchor,
             coalesce(sum(COLUMNS('_click|_uv')), 0)::BIGINT
      FROM ${traffic}, range(1, 36) AS t(days_ahead)
      WHERE goods_id IS NOT NULL AND isodow(anchor) = 1
      GROUP BY 1, 2)
