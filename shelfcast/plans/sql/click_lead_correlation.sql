WITH weeks AS ${history_weeks},
sold AS (
    SELECT goods_id, week, sum(goods_num) AS units
    FROM weeks JOIN ${sales} ON day BETWEEN week_start AND week_start + 6 GROUP BY ALL
), visited AS (
    SELECT goods_id, week, sum(goods_click) AS clicks
    FROM weeks JOIN ${traffic} ON day BETWEEN week_start AND week_start + 6 GROUP BY ALL
), series AS (
    SELECT goods_id, week, coalesce(units, 0) AS units, coalesce(clicks, 0) AS clicks
    FROM (SELECT DISTINCT goods_id FROM sold JOIN visited USING (goods_id)) JOIN weeks ON true
    LEFT JOIN sold USING (goods_id, week) LEFT JOIN visited USING (goods_id, week)
)
SELECT goods_id, later.week - now.week AS lead_weeks,
       CASE WHEN min(now.clicks) < max(now.clicks) AND min(later.units) < max(later.units)
            THEN round(corr(now.clicks, later.units), 9) END AS correlation
FROM series AS now JOIN series AS later USING (goods_id)
WHERE lead_weeks BETWEEN 0 AND 6
GROUP BY 1, 2
