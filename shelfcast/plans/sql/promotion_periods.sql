WITH spans AS (FROM ${promotions} WHERE goods_id IS NOT NULL AND first_day <= last_day),
starts AS (
    SELECT DISTINCT goods_id, first_day AS period_start FROM spans AS this
    WHERE NOT EXISTS (FROM spans AS other WHERE other.goods_id = this.goods_id
                      AND this.first_day - 1 BETWEEN other.first_day AND other.last_day)
)
SELECT spans.goods_id, period_start, max(last_day) AS period_end, count(*) AS n_promotions,
       min(promote_price) AS lowest_price
FROM spans ASOF JOIN starts ON spans.goods_id = starts.goods_id AND first_day >= period_start
GROUP BY ALL
