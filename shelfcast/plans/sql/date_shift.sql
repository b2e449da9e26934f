SELECT DISTINCT day AS anchor, day + 38 AS label_start, day + 45 AS label_end
FROM ${sales} WHERE day IS NOT NULL
