SELECT run_id, count(DISTINCT sku_id) AS row_count,
       (SELECT count(*) FROM submit_example) - count(DISTINCT sku_id) FILTER (listed)
           AS missing_skus,
       count(DISTINCT sku_id) FILTER (NOT listed) AS unlisted_skus,
       count(*) FILTER (x IS NULL OR isnan(x)) AS missing_values,
       count(*) FILTER (isinf(x)) AS infinite_values,
       count(*) FILTER (isfinite(x) AND x < 0) AS negative_values,
       row_count = (SELECT count(*) FROM submit_example)
           AND unlisted_skus + missing_values + infinite_values + negative_values = 0 AS is_valid
FROM (SELECT run_id, sku_id, sku_id IN (SELECT sku_id FROM submit_example) AS listed,
             unnest([week1, week2, week3, week4, week5]) AS x
      FROM saved_forecasts)
GROUP BY run_id
