WITH windows AS (SELECT *, false AS restricted FROM ${schedule_windows})
FROM ${wide_features}
