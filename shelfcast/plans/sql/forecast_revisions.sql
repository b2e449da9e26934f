WITH runs AS (
    SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS previous_run_id
    FROM (SELECT DISTINCT run_id FROM saved_forecasts) QUALIFY previous_run_id IS NOT NULL
), saved AS (
    SELECT run_id AS id, sku_id,
           [CASE WHEN isfinite(x) THEN x END FOR x IN [week1, week2, week3, week4, week5]] AS weeks,
           coalesce(list_sum(weeks), 0) AS total
    FROM saved_forecasts
)
SELECT run_id, sku_id, previous_run_id,
       CASE WHEN earlier.id IS NULL THEN 'added' WHEN later.id IS NULL THEN 'dropped'
            ELSE 'changed' END AS change_kind,
       earlier.total AS previous_total, later.total AS new_total
FROM (FROM runs JOIN saved ON id = run_id) AS later
FULL JOIN (FROM runs JOIN saved ON id = previous_run_id) AS earlier
     USING (run_id, previous_run_id, sku_id)
WHERE later.weeks IS DISTINCT FROM earlier.weeks
