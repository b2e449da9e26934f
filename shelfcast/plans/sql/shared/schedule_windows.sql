SELECT DISTINCT anchor, weeks::INT AS weeks FROM ${schedule_anchors}, range(5, 9) AS t(weeks)
