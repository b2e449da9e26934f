WITH windows AS (SELECT *, false AS restricted FROM ${schedule_windows})
SELECT anchor, weeks AS window_weeks, count(*) AS n_skus,
       count(*) FILTER (NOT has_sales) AS n_unsold,
       count(*) FILTER (has_sales AND promote_price_mean = 0) AS n_no_promotion,
       count(*) FILTER (has_sales AND total_click = 0) AS n_no_clicks,
       count(*) FILTER (has_sales AND sales_uv = 0) AS n_no_buyers,
       count(*) FILTER (has_sales AND season_0 + season_1 + season_2 + season_3 + season_4 = 0)
           AS n_no_season
FROM ${feature_blocks} GROUP BY ALL
