WITH anchors AS (FROM ${schedule_anchors} WHERE phase = 'train')
SELECT horizon, feature_name, count(*) FILTER (x <> 0) AS n_nonzero,
       CASE WHEN min(x) < max(x) AND min(label_units) < max(label_units)
            THEN corr(x, label_units) END AS correlation
FROM ${examples} UNPIVOT (x FOR feature_name IN (COLUMNS('_window_size_')))
GROUP BY 1, 2
