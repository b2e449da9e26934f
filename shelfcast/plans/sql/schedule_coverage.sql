WITH sold AS (SELECT DISTINCT day FROM ${sales}), visited AS (SELECT DISTINCT day FROM ${traffic})
SELECT *, sales_days = 56 AND traffic_days = 56 AND label_days = 7 AS covered
FROM (SELECT *, anchor + 38 AS label_start, anchor + 45 AS label_end,
             (SELECT count(*) FROM sold WHERE anchor - day BETWEEN 1 AND 56) AS sales_days,
             (SELECT count(*) FROM visited WHERE anchor - day BETWEEN 1 AND 56) AS traffic_days,
             (SELECT count(*) FROM sold WHERE day - anchor BETWEEN 38 AND 44) AS label_days
      FROM ${schedule_anchors})
