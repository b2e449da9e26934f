"""Jobs that validate, evaluate, cap and blend saved forecasts.

``weeks`` is the forecast period, and ``history`` is the period used to compute the caps.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.functions.literals import create_small_df
from shelfcast.models import blend
from shelfcast.operators import accuracy, envelope, forecasts, sketches
from shelfcast.operators.catalog import sku_segments
from shelfcast.operators.envelope import CAP_DEVIATIONS
from shelfcast.periods import Weeks
from shelfcast.schedule import HISTORY_WEEKS, SAVED_FORECAST_WEEKS
from shelfcast.sources import forecast_files
from shelfcast.sources.extracts import read_table, read_tables
from shelfcast.sources.files import Location
from shelfcast.sources.forecast_files import read_forecast
from shelfcast.sources.schemas import GOODS, RELATION, SALES, SAVED_FORECASTS, UNIVERSE
from shelfcast.sources.workspace import materialize, output_folder


def _read_cells(spark: SparkSession, input_dir: str, weeks: Weeks) -> DataFrame:
    saved_runs, sales, universe = read_tables(
        spark, input_dir, SAVED_FORECASTS, SALES, UNIVERSE
    )
    return accuracy.build_forecast_cells(saved_runs, sales, universe, weeks)


def _write_capped_runs(with_caps: DataFrame, output: Location) -> None:
    week_cols = forecasts.weeks_of(with_caps)
    capped = forecasts.apply_cap(with_caps).select("run_id", "sku_id", *week_cols)
    forecast_files.add_capped_runs(capped, output)


def sku_sales_envelope(
    spark: SparkSession,
    input_dir: str,
    *,
    history: Weeks = HISTORY_WEEKS,
    deviations: float = CAP_DEVIATIONS,
) -> DataFrame:
    """Compute each listed SKU's forecast cap from its weekly sales statistics."""
    sales, universe = read_tables(spark, input_dir, SALES, UNIVERSE)
    return envelope.sales_envelope(sales, universe, history, deviations)


def sku_weekly_stats_wide(
    spark: SparkSession, input_dir: str, *, history: Weeks = HISTORY_WEEKS
) -> DataFrame:
    """Return the weekly means and standard deviations for each listed SKU's cap, in wide format."""
    return envelope.wide_weekly_stats(
        *read_tables(spark, input_dir, SALES, UNIVERSE), history
    )


def clipped_sales_envelope(
    spark: SparkSession,
    input_dir: str,
    *,
    history: Weeks = HISTORY_WEEKS,
    deviations: float = CAP_DEVIATIONS,
) -> DataFrame:
    """Compute a cap from each listed SKU's weekly totals that is robust to peak weeks."""
    sales, universe = read_tables(spark, input_dir, SALES, UNIVERSE)
    return envelope.clipped_envelope(sales, universe, history, deviations)


def cap_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    history: Weeks = HISTORY_WEEKS,
    deviations: float = CAP_DEVIATIONS,
) -> DataFrame:
    """Clip outliers in the saved forecasts to their SKU's cap. Unlisted SKUs are not capped.

    Writes each run to a new forecast file ``submit_<run id>_capped``, preserving existing files.
    """
    output = output_folder(spark, output_dir, "cap_forecast")
    saved_runs, sales, universe = read_tables(
        spark, input_dir, SAVED_FORECASTS, SALES, UNIVERSE
    )
    caps = envelope.sales_envelope(sales, universe, history, deviations)
    columns = ["run_id", "sku_id", "cap", *forecasts.weeks_of(saved_runs)]
    with_caps = materialize(
        saved_runs.join(caps, "sku_id", "left").select(columns), "caps"
    )
    _write_capped_runs(with_caps, output)
    return forecasts.apply_cap(with_caps)


def audit_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    forecast_file: str | None = None,
    weeks: Weeks = SAVED_FORECAST_WEEKS,
    history: Weeks = HISTORY_WEEKS,
    deviations: float = CAP_DEVIATIONS,
) -> DataFrame:
    """Evaluate forecasts against actual sales, before and after capping.

    Audits ``forecast_file`` if given, otherwise all saved forecasts. Capped runs are written as in
    :func:`cap_forecast`, and the originals are preserved.
    """
    output = output_folder(spark, output_dir, "audit_forecast")
    if forecast_file is None:
        saved_runs = read_table(spark, input_dir, SAVED_FORECASTS)
    else:
        saved_runs = read_forecast(Location(spark, forecast_file), weeks.count)
    sales, universe = read_tables(spark, input_dir, SALES, UNIVERSE)
    caps = envelope.sales_envelope(sales, universe, history, deviations).select(
        "sku_id", "cap"
    )
    with_actuals = accuracy.with_actuals(
        saved_runs.join(caps, "sku_id", "left"), sales, universe, weeks
    )
    with_actuals = materialize(with_actuals, "audit")
    _write_capped_runs(with_actuals, output)
    return accuracy.evaluate_caps(accuracy.to_cells(with_actuals, weeks))


def audit_run_archive(
    spark: SparkSession,
    input_dir: str,
    archive_dir: str | None = None,
    *,
    weeks: Weeks = SAVED_FORECAST_WEEKS,
    history: Weeks = HISTORY_WEEKS,
) -> DataFrame:
    """Write a capped copy next to each archived forecast file, and evaluate all runs as stored.

    ``archive_dir`` defaults to ``input_dir``. Runs that are already capped are only evaluated, so
    the job is safe to rerun as files are added.
    """
    archive = Location(spark, archive_dir or input_dir)
    sales, universe = read_tables(spark, input_dir, SALES, UNIVERSE)
    caps = materialize(envelope.sales_envelope(sales, universe, history), "caps")
    runs: dict[str, DataFrame] = {}

    def read_new_runs() -> dict[str, str]:
        for run_id, file in forecast_files.forecast_files(archive).items():
            if run_id not in runs:
                runs[run_id] = read_forecast(file, weeks.count)
        return {run_id: forecast_files.uncapped_run_id(run_id) for run_id in runs}

    source_by_run = read_new_runs()
    if not source_by_run:
        raise FileNotFoundError(f"{archive} holds no forecast file")
    processed_ids = {
        run_id
        for pair in source_by_run.items()
        if len(set(pair)) == 2
        for run_id in pair
    }
    for run_id in source_by_run.keys() - processed_ids:
        _write_capped_runs(runs[run_id].join(caps, "sku_id", "left"), archive)

    lineage = (
        (source, source != run_id, run_id) for run_id, source in read_new_runs().items()
    )
    lineage_df = create_small_df(
        spark, lineage, "source_run_id string, is_capped boolean, run_id string"
    )
    all_runs = reduce(DataFrame.unionByName, runs.values())
    metrics = accuracy.summarize_runs(
        accuracy.with_actuals(all_runs, sales, universe, weeks), weeks
    )
    report = lineage_df.join(metrics, "run_id", "left").na.fill(
        0, ["row_count", "forecast_units"]
    )
    return report.select(*lineage_df.columns, *metrics.columns[1:])


def cap_multiplier_sweep(
    spark: SparkSession,
    input_dir: str,
    *,
    weeks: Weeks = SAVED_FORECAST_WEEKS,
    history: Weeks = HISTORY_WEEKS,
    multipliers: tuple[int, ...] = (1, 2, 3, 5, 10, 20),
) -> DataFrame:
    """Compare each saved run's error across cap multipliers to help tune the cap."""
    saved_runs, sales, universe = read_tables(
        spark, input_dir, SAVED_FORECASTS, SALES, UNIVERSE
    )
    saved_runs = saved_runs.join(
        envelope.sales_envelope(sales, universe, history), "sku_id", "left"
    )
    return accuracy.sweep_cap_multipliers(
        accuracy.build_forecast_cells(saved_runs, sales, universe, weeks), multipliers
    )


def validate_forecast_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check that each saved run covers exactly the listed SKUs and contains only valid values."""
    return forecasts.validate(*read_tables(spark, input_dir, SAVED_FORECASTS, UNIVERSE))


def forecast_revisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the SKUs that each saved run added, dropped or changed since the previous run."""
    return forecasts.revisions(read_table(spark, input_dir, SAVED_FORECASTS))


def forecast_error_by_segment(
    spark: SparkSession, input_dir: str, *, weeks: Weeks = SAVED_FORECAST_WEEKS
) -> DataFrame:
    """Compute each saved run's forecast error and bias by season and category."""
    saved_runs, sales, universe, relation, goods = read_tables(
        spark, input_dir, SAVED_FORECASTS, SALES, UNIVERSE, RELATION, GOODS
    )
    with_segments = saved_runs.join(sku_segments(relation, goods), "sku_id", "left")
    cells = accuracy.build_forecast_cells(with_segments, sales, universe, weeks)
    return accuracy.compute_error_metrics(
        cells, "run_id", "goods_season", "category_id"
    )


def worst_forecast_skus(
    spark: SparkSession,
    input_dir: str,
    *,
    weeks: Weeks = SAVED_FORECAST_WEEKS,
    top: int = 100,
) -> DataFrame:
    """List the SKUs that contribute most to each saved run's squared error."""
    return accuracy.top_skus_by_error(_read_cells(spark, input_dir, weeks), top)


def approx_forecast_error_bands(
    spark: SparkSession,
    input_dir: str,
    *,
    weeks: Weeks = SAVED_FORECAST_WEEKS,
    percents: tuple[int, ...] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Estimate percentiles of actual minus forecast per run and week, for prediction intervals."""
    cells = accuracy.filter_scored_cells(_read_cells(spark, input_dir, weeks))
    error = col("actual") - col("forecast")
    return sketches.approx_quantiles(cells, ["run_id", "horizon"], error, percents)


def blend_forecasts(
    spark: SparkSession, input_dir: str, *, weeks: Weeks = SAVED_FORECAST_WEEKS
) -> DataFrame:
    """Fit the weighted average of the saved runs that minimises error against actual sales."""
    return blend.fit(
        *read_tables(spark, input_dir, SAVED_FORECASTS, SALES, UNIVERSE), weeks
    )
