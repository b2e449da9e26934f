SELECT run_id, CASE WHEN count(mse) = 5 THEN sum(mse) END AS total_mse
FROM ${run_errors} GROUP BY run_id
