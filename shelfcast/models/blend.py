"""Blend forecast runs into the weighted average that minimises squared error against actual sales.

The optimal weights are sparse, so the blend is solved exactly on a small working set of runs. One
pass over all runs then finds candidates that would improve it. This repeats until none remain.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    map_from_arrays,
    map_from_entries,
    struct,
    zip_with,
)

from shelfcast.functions.literals import explode_literals, create_small_df
from shelfcast.functions.numbers import finite_or_zero, zero_if_null
from shelfcast.models import matrices
from shelfcast.operators.demand import build_sku_weekly_series
from shelfcast.periods import Weeks
from shelfcast.sources.forecast_files import week_columns
from shelfcast.sources.workspace import materialize

_MAX_ENTERING_RUNS = 32

# At convergence, no other blend can reduce the error by more than twice this fraction.
_TOLERANCE = 1e-7


def simplex_weights(gram: np.ndarray) -> np.ndarray:
    """Return non-negative weights that sum to 1 and minimise ``w @ gram @ w``.

    Uses Wolfe's minimum-norm-point method (1976): add the run with the lowest gradient to the
    active set, solve exactly on that set, and drop any run whose weight would become negative.
    """
    gram = gram / (gram.diagonal().min() or 1.0)
    weights = np.eye(len(gram))[gram.diagonal().argmin()]
    while True:
        active = weights > 0
        active[(gram @ weights).argmin()] = True
        new_weights = _minimise_on_active_set(gram, weights, active)
        if new_weights @ gram @ new_weights >= weights @ gram @ weights:
            return weights
        weights = new_weights


def _minimise_on_active_set(
    gram: np.ndarray, weights: np.ndarray, active: np.ndarray
) -> np.ndarray:
    while True:
        # The weights sum to 1, so adding 1 to every entry only shifts the objective by a constant.
        system = gram[np.ix_(active, active)] + 1
        scale = 1 / np.sqrt(system.diagonal())
        solution = scale * np.linalg.lstsq(system * np.outer(scale, scale), scale)[0]
        target = np.zeros(len(weights))
        target[active] = solution / solution.sum()
        infeasible = np.flatnonzero(target < 0)
        if not infeasible.size:
            return target
        step_limits = weights[infeasible] / (weights[infeasible] - target[infeasible])
        weights = np.maximum(weights + step_limits.min() * (target - weights), 0)
        active[infeasible[step_limits.argmin()]] = False


def _error_gram_matrix(_key: tuple, cells: np.ndarray) -> np.ndarray:
    errors = cells[:, 1:] - cells[:, :1]
    return errors.T @ errors


def _dot(left_col: str, right_col: str, weeks: Weeks) -> Column:
    return sum(
        col(left_col)[week] * col(right_col)[week] for week in range(weeks.count)
    )


def _fit_blend(
    forecasts: DataFrame, actuals: DataFrame, run_ids: list[str], weeks: Weeks
) -> tuple[dict[str, float], float]:
    """Blend ``run_ids`` optimally and return the positive weights and sum of squared errors."""
    by_run = map_from_entries(collect_list(struct("run_id", "values"))).alias("by_run")
    forecast_cols = (
        coalesce(get(col("by_run")[run_id], "week"), lit(0.0)).alias(f"run{index}")
        for index, run_id in enumerate(run_ids)
    )
    sku_forecasts = (
        forecasts.filter(col("run_id").isin(run_ids)).groupBy("sku_id").agg(by_run)
    )
    sku_weeks = (
        actuals.join(sku_forecasts, "sku_id", "left")
        .withColumn("week", explode_literals(range(weeks.count)))
        .select(get("series", "week").alias("actual"), *forecast_cols)
    )
    gram = matrices.totals(sku_weeks, [], _error_gram_matrix)[()]
    weights = simplex_weights(gram)
    blend = {
        run_id: weight
        for run_id, weight in zip(run_ids, weights.tolist())
        if weight > 0
    }
    return blend, max(float(weights @ gram @ weights), 0.0)


def _find_improving_runs(
    forecasts: DataFrame,
    actuals: DataFrame,
    blend: dict[str, float],
    sse: float,
    weeks: Weeks,
) -> list[str]:
    """Return the IDs of runs outside the blend that give the steepest decrease in its error."""
    weight = map_from_arrays(lit(list(blend)), lit(list(blend.values())))[col("run_id")]
    sums = [
        F.sum(weight * col("values")[n]).alias(f"blend{n}") for n in range(weeks.count)
    ]
    blended = (
        forecasts.filter(col("run_id").isin(list(blend))).groupBy("sku_id").agg(*sums)
    )
    residuals = (
        zero_if_null(f"blend{week}") - col("series")[week]
        for week in range(weeks.count)
    )
    errors = actuals.join(blended, "sku_id", "left").withColumn(
        "errors", array(*residuals)
    )
    dot_products = forecasts.join(errors, "sku_id", "left").groupBy("run_id")
    dot_products = dot_products.agg(
        F.sum(_dot("values", "errors", weeks)).alias("product")
    )
    # Dot product of the run's and the blend's residuals, including SKUs missing from the run.
    gradient = (
        zero_if_null("product")
        - errors.agg(F.sum(_dot("series", "errors", weeks))).first()[0]
    )
    candidates = dot_products.filter(gradient < sse * (1 - _TOLERANCE)).orderBy(
        gradient, "run_id"
    )
    return [
        row.run_id
        for row in candidates.take(_MAX_ENTERING_RUNS)
        if row.run_id not in blend
    ]


def fit(
    saved_forecasts: DataFrame, sales: DataFrame, universe: DataFrame, weeks: Weeks
) -> DataFrame:
    """Fit blend weights over all listed SKUs and ``weeks``.

    Returns ``run_id, weight, run_mse, blend_mse``. Missing or non-finite forecasts count as 0.
    """
    forecast = array(*(finite_or_zero(col(week)) for week in week_columns(weeks.count)))
    forecasts = saved_forecasts.select("run_id", "sku_id", forecast.alias("values"))
    actuals = build_sku_weekly_series(sales, universe, weeks)
    actuals = actuals.withColumn("series", col("series").cast("array<double>"))
    actuals = materialize(actuals, "actuals")
    squared_sales = _dot("series", "series", weeks)
    n_skus, total_squared_sales = actuals.agg(count("*"), F.sum(squared_sales)).first()

    errors = zip_with("values", "series", lambda predicted, actual: predicted - actual)
    run_totals = (
        forecasts.join(actuals, "sku_id", "left")
        .withColumn("errors", errors)
        .groupBy("run_id")
        .agg(
            F.sum(_dot("errors", "errors", weeks)).alias("own"),
            F.sum(squared_sales).alias("met"),
        )
    )
    run_sse = zero_if_null("own") + ((total_squared_sales or 0.0) - zero_if_null("met"))
    runs = materialize(run_totals.select("run_id", run_sse.alias("error")), "runs")

    candidates = [
        row.run_id for row in runs.orderBy("error", "run_id").take(_MAX_ENTERING_RUNS)
    ]
    if candidates and not n_skus:
        raise ValueError("there are no listed SKUs to fit a blend on")
    blend = {}
    sse = np.inf
    has_all_runs = len(candidates) < _MAX_ENTERING_RUNS
    while candidates:
        new_blend, new_sse = _fit_blend(
            forecasts, actuals, [*blend, *candidates], weeks
        )
        if blend and new_sse >= sse:
            break
        blend, sse = new_blend, new_sse
        candidates = (
            []
            if has_all_runs
            else _find_improving_runs(forecasts, actuals, blend, sse, weeks)
        )

    n_sku_weeks = max(n_skus * weeks.count, 1)
    weights = create_small_df(
        saved_forecasts.sparkSession, blend.items(), "run_id string, weight double"
    )
    return runs.join(weights, "run_id", "left").select(
        "run_id",
        zero_if_null("weight").alias("weight"),
        (col("error") / n_sku_weeks).alias("run_mse"),
        lit(sse / n_sku_weeks).alias("blend_mse"),
    )
