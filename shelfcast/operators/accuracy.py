"""Forecast error metrics.

Most operators here take *cells*: one row per forecast value, with its ``horizon``, the ``forecast``
and the ``actual`` units. A cell that cannot be scored has a null forecast, which aggregates skip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    desc,
    isnotnull,
    lit,
    row_number,
    try_divide,
    when,
)

from shelfcast.functions.literals import explode_literals, unpivot_sql_rows
from shelfcast.functions.numbers import (
    clip_upper,
    finite_or_null,
    finite_or_zero,
    not_negative,
    sum_columns,
)
from shelfcast.operators.demand import sum_listed_units_by_period, week_periods
from shelfcast.operators.envelope import cap_at
from shelfcast.operators.joins import with_report_totals
from shelfcast.periods import Weeks


def squared_error(forecast: Column | None = None) -> Column:
    error = (col("forecast") if forecast is None else forecast).cast("double") - col(
        "actual"
    )
    return error * error


def absolute_error() -> Column:
    return F.abs(col("forecast") - col("actual"))


def sum_if_complete(column: str) -> Column:
    """Sum weekly errors; null if any is missing, since a partial sum would understate the error."""
    return when(count(column) == count("*"), F.sum(column))


def with_total_mse(horizon_errors: DataFrame) -> DataFrame:
    """Add ``total_mse``, the overall forecast score: the unweighted sum of the weekly ``mse``."""
    return with_report_totals(horizon_errors, total_mse=sum_if_complete("mse"))


def validation_errors(cells: DataFrame, lead_days: int) -> DataFrame:
    """Compute the mean squared error per ``horizon`` and ``anchor``, along with the total."""
    label_end = date_add("anchor", lead_days).alias("label_end")
    return with_total_mse(
        cells.groupBy("horizon", "anchor", label_end).agg(
            count("*").alias("n_skus"),
            F.sum("actual").alias("actual_units"),
            avg(squared_error()).alias("mse"),
        )
    )


def with_actuals(
    forecasts: DataFrame, sales: DataFrame, universe: DataFrame, weeks: Weeks
) -> DataFrame:
    """Add ``actual1, actual2, ...`` to forecasts for ``weeks``; null for unlisted SKUs."""
    actuals = sum_listed_units_by_period(sales, universe, week_periods(weeks, "actual"))
    return forecasts.join(actuals, "sku_id", "left")


def to_cells(wide_df: DataFrame, weeks: Weeks) -> DataFrame:
    """Unpivot :func:`with_actuals` output. Only finite forecasts of listed SKUs are scored."""
    pairs = [
        {"horizon": n, "forecast": f"week{n}", "actual": f"actual{n}"}
        for n in weeks.numbers
    ]
    wide_columns = [pair[field] for pair in pairs for field in ("forecast", "actual")]
    valid_forecast = when(col("actual").isNotNull(), finite_or_null(col("forecast")))
    return (
        wide_df.select("*", unpivot_sql_rows(pairs))
        .drop(*wide_columns)
        .withColumn("forecast", valid_forecast)
    )


def build_forecast_cells(
    forecasts: DataFrame, sales: DataFrame, universe: DataFrame, weeks: Weeks
) -> DataFrame:
    """Join wide forecasts to actuals for ``weeks`` and unpivot to cells, keeping other columns."""
    return to_cells(with_actuals(forecasts, sales, universe, weeks), weeks)


def filter_scored_cells(cells: DataFrame) -> DataFrame:
    return cells.filter(col("forecast").isNotNull())


def compute_run_errors(cells: DataFrame) -> DataFrame:
    """Compute the scored cell count, underforecast count and ``mse`` per run and horizon."""
    return aggregate_errors(error_terms(cells)).drop("squared_errors")


def error_terms(cells: DataFrame) -> DataFrame:
    """Return each cell's contribution to its run's error aggregates."""
    return cells.select(
        "run_id",
        "horizon",
        isnotnull("forecast").cast("long").alias("n_scored"),
        _underforecast_flag(col("actual")).alias("n_exceeded"),
        squared_error().alias("squared_errors"),
    )


def compute_error_deltas(cells: DataFrame) -> DataFrame:
    """Compute the change in :func:`error_terms` when ``actual`` is incremented by ``added``."""
    old_actual = col("actual")
    new_actual = col("actual") + col("added")
    delta = col("added") * (old_actual + new_actual - 2 * col("forecast"))
    return cells.select(
        "run_id",
        "horizon",
        lit(0).cast("long").alias("n_scored"),
        (_underforecast_flag(new_actual) - _underforecast_flag(old_actual)).alias(
            "n_exceeded"
        ),
        finite_or_null(delta).alias("squared_errors"),
    )


def aggregate_errors(terms: DataFrame) -> DataFrame:
    """Sum error terms, deltas or previous aggregates per run and horizon, and add ``mse``."""
    measures = sum_columns(["n_scored", "n_exceeded", "squared_errors"])
    sums = terms.groupBy("run_id", "horizon").agg(*measures)
    return sums.withColumn(
        "mse", try_divide(not_negative(col("squared_errors")), "n_scored")
    )


def _underforecast_flag(units: Column) -> Column:
    return when(units > col("forecast"), 1).otherwise(0).cast("long")


def summarize_runs(wide_df: DataFrame, weeks: Weeks) -> DataFrame:
    """Aggregate :func:`with_actuals` output to ``run_id, row_count, forecast_units, total_mse``."""
    forecasts = {n: col(f"week{n}") for n in weeks.numbers}
    errors = (
        finite_or_null(forecast) - col(f"actual{n}")
        for n, forecast in forecasts.items()
    )
    return wide_df.groupBy("run_id").agg(
        count("*").alias("row_count"),
        F.sum(sum(map(finite_or_zero, forecasts.values()))).alias("forecast_units"),
        sum(avg(error * error) for error in errors).alias("total_mse"),
    )


def evaluate_caps(cells: DataFrame) -> DataFrame:
    """Compute the MSE per run and horizon before and after clipping forecasts to ``cap``."""
    errors = cells.groupBy("run_id", "horizon").agg(
        count("forecast").alias("n_scored"),
        avg(squared_error()).alias("mse_before"),
        avg(squared_error(clip_upper(col("forecast"), col("cap")))).alias("mse_after"),
    )
    return with_report_totals(
        errors,
        by=["run_id"],
        total_before=sum_if_complete("mse_before"),
        total_after=sum_if_complete("mse_after"),
    )


def sweep_cap_multipliers(cells: DataFrame, multipliers: Sequence[int]) -> DataFrame:
    """Compute total MSE per run with forecasts capped at each multiple of the sales envelope."""
    forecast = col("forecast")
    cap = cap_at(col("multiplier"))
    return (
        cells.withColumn("multiplier", explode_literals(sorted(set(multipliers))))
        .groupBy("run_id", "multiplier", "horizon")
        .agg(
            count_if(forecast > cap).alias("n_capped"),
            avg(squared_error(clip_upper(forecast, cap))).alias("mse"),
        )
        .groupBy("run_id", "multiplier")
        .agg(
            F.sum("n_capped").alias("n_capped"),
            sum_if_complete("mse").alias("total_mse"),
        )
    )


def compute_error_metrics(cells: DataFrame, *keys: str) -> DataFrame:
    """Compute unit totals and error metrics for the scored cells, grouped by ``keys``."""
    return (
        filter_scored_cells(cells)
        .groupBy(*keys)
        .agg(
            count("*").alias("n_cells"),
            F.sum("actual").alias("actual_units"),
            F.sum("forecast").alias("forecast_units"),
            avg(squared_error()).alias("mse"),
            avg(absolute_error()).alias("mae"),
            try_divide(F.sum(absolute_error()), F.sum(F.abs("actual"))).alias("wape"),
        )
    )


def build_leaderboard(cells: DataFrame) -> DataFrame:
    """Rank methods by ``total_mse`` across anchors, with their ``mae`` and relative ``bias``."""
    total_actual = F.sum("actual_units")
    return (
        compute_error_metrics(cells, "method", "anchor")
        .groupBy("method")
        .agg(
            F.sum("mse").alias("total_mse"),
            avg("mae").alias("mae"),
            try_divide(F.sum("forecast_units") - total_actual, total_actual).alias(
                "bias"
            ),
        )
        .orderBy("total_mse", "method")
    )


def top_skus_by_error(cells: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` SKUs of each run by squared error, with their share of the run's error.

    Spark applies the row-number limit in each task before the shuffle, so no single task has to
    sort all of a run's SKUs.
    """
    sku_errors = (
        filter_scored_cells(cells)
        .groupBy("run_id", "sku_id")
        .agg(F.round(F.sum(squared_error()), 6).alias("squared_error"))
    )
    run_totals = sku_errors.groupBy("run_id").agg(
        F.sum("squared_error").alias("run_error")
    )
    rank_window = Window.partitionBy("run_id").orderBy(desc("squared_error"), "sku_id")
    ranked = sku_errors.withColumn("error_rank", row_number().over(rank_window))
    error_share = try_divide("squared_error", "run_error").alias("error_share")
    return (
        ranked.filter(col("error_rank") <= top_n)
        .join(run_totals, "run_id")
        .select("run_id", "error_rank", "sku_id", "squared_error", error_share)
    )
