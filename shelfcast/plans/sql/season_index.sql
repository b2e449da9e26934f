WITH curves AS (
    SELECT code::INT AS goods_season, first_day::DATE AS month_start,
           coalesce(sum(goods_num), 0)::BIGINT AS units
    FROM (range(5) AS c(code)
          JOIN range(DATE '2017-03-01', DATE '2018-03-01', INTERVAL 1 MONTH) AS m(first_day)
            ON true)
    LEFT JOIN (${sales} JOIN goodsinfo USING (goods_id))
           ON goods_season = code AND date_trunc('month', day) = first_day
    GROUP BY code, first_day
)
SELECT *, (units / day(last_day(month_start)))
          / nullif(sum(units) OVER (PARTITION BY goods_season) / 365, 0) AS demand_index
FROM curves
