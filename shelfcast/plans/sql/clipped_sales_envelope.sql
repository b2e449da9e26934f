WITH RECURSIVE passes AS (
    SELECT sku_id, 0 AS n_rounds, count(*) FILTER (units > 0) AS weeks,
           coalesce(list(units) FILTER (units > 0), []) AS kept,
           coalesce(list_avg(kept), 0) + 2 * coalesce(list_stddev_samp(kept), 0) AS cap
    FROM ${weekly_series} GROUP BY sku_id
    UNION ALL
    SELECT sku_id, n_rounds + 1, weeks, rest,
           list_avg(rest) + 2 * coalesce(list_stddev_samp(rest), 0)
    FROM (SELECT *, [x FOR x IN kept IF x - cap <= 0.000001] AS rest FROM passes)
    WHERE len(rest) < len(kept)
)
SELECT sku_id, n_rounds, len(kept)::INT AS weeks_kept, (weeks - len(kept))::INT AS weeks_dropped,
       cap
FROM passes QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY sku_id)
