-- Every value of the saved forecasts beside the units sold; null unless it can be scored.
SELECT c.run_id, c.sku_id, c.horizon,
       CASE WHEN isfinite(c.value) AND u.sku_id IS NOT NULL THEN c.value END AS forecast,
       coalesce(sum(s.goods_num), 0)::BIGINT AS actual
FROM (SELECT run_id, sku_id, unnest([1, 2, 3, 4, 5]) AS horizon,
             unnest([week1, week2, week3, week4, week5]) AS value
      FROM saved_forecasts) AS c
LEFT JOIN submit_example AS u ON u.sku_id = c.sku_id
LEFT JOIN ${sales} AS s
       ON s.sku_id = c.sku_id AND s.day - (DATE '2018-02-08' + 7 * (c.horizon - 1)) BETWEEN 0 AND 6
GROUP BY 1, 2, 3, 4
