WITH anchors AS (FROM ${schedule_anchors} WHERE phase <> 'validate')
SELECT horizon, feature_name, avg(x) FILTER (phase = 'train') AS train_mean,
       stddev_pop(x) FILTER (phase = 'train') AS train_std,
       avg(x) FILTER (phase = 'predict') AS predict_mean,
       (predict_mean - train_mean) / nullif(train_std, 0) AS mean_shift
FROM ${examples} UNPIVOT (x FOR feature_name IN (COLUMNS('_window_size_')))
GROUP BY 1, 2
