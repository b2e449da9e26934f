SELECT sku_id, n AS selling_weeks, span / n AS mean_interval,
       (n * squares - total * total) / (total * total) AS size_variation,
       CASE WHEN n = 0 THEN 'none'
            WHEN 100 * span < 132 * n
            THEN if(100 * n * squares < 149 * total * total, 'smooth', 'erratic')
            ELSE if(100 * n * squares < 149 * total * total, 'intermittent', 'lumpy')
       END AS demand_class
FROM (SELECT sku_id, count(*) FILTER (units > 0) AS n, 56 - min(week) FILTER (units > 0) AS span,
             sum(units) FILTER (units > 0) AS total,
             sum(units::HUGEINT * units) FILTER (units > 0) AS squares
      FROM ${weekly_series} GROUP BY sku_id)
