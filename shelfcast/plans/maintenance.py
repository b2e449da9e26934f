"""Jobs that merge sales corrections and new forecast runs into stored tables.

Each job creates its tables in the output directory on the first run and updates them on later runs.
All are safe to interrupt and rerun, and accept input batches in any order.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.operators import forecasts, updates
from shelfcast.operators.cleaning import filter_by_weeks
from shelfcast.operators.demand import calendar_week_units
from shelfcast.sources.extracts import read_table
from shelfcast.sources.files import Location
from shelfcast.sources.reports import quarantine
from shelfcast.sources.schemas import SALES, SALES_UPDATES, SAVED_FORECASTS
from shelfcast.sources.stored_table import StoredTable
from shelfcast.sources.workspace import output_folder


def usable_updates(input_dir: str, output: Location) -> DataFrame:
    """Return the valid incoming updates and quarantine the rest in ``unusable_updates``."""
    raw_updates = read_table(output.spark, input_dir, SALES_UPDATES)
    quarantine(
        updates.filter_invalid_updates(raw_updates),
        output / "unusable_updates",
        updates.sales_month(),
    )
    return updates.filter_valid_updates(raw_updates)


def merge_sales_updates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving sales, corrections and deletes into the stored table ``sales_ledger``.

    Only weekly partitions with a superseding update are rewritten. Invalid updates are quarantined
    in ``unusable_updates``. Returns all sales after the merge, with raw values.
    """
    output = output_folder(spark, output_dir, "merge_sales_updates")
    ledger = StoredTable(output / "sales_ledger", updates.sales_week())
    if not ledger.exists():
        ledger.replace(updates.init_ledger(read_table(spark, input_dir, SALES)))
    valid_updates = usable_updates(input_dir, output)
    ledger.merge(
        updates.get_superseding_updates(
            valid_updates, ledger.read_around(valid_updates)
        ),
        updates.settle,
    )
    return updates.current_sales(ledger.read())


def refresh_weekly_units(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    this_run: bool = False,
) -> DataFrame:
    """Incrementally refresh the stored table ``weekly_units`` after sales corrections.

    Only weeks affected by the incoming updates are recomputed, using the sales and the latest
    updates accumulated in ``winning_updates``. Returns the SKUs whose units in these weeks now
    differ from the raw sales or, with ``this_run``, from the values stored before this run.
    """
    output = output_folder(spark, output_dir, "refresh_weekly_units")
    sales = read_table(spark, input_dir, SALES)
    weekly_table = StoredTable(output / "weekly_units", col("week_start"))
    if not weekly_table.exists():
        weekly_table.replace(calendar_week_units(sales))

    valid_updates = usable_updates(input_dir, output)
    updates_table = StoredTable(output / "winning_updates", updates.sales_week())
    affected_weeks = updates_table.merge(valid_updates, updates.winners)

    sales = filter_by_weeks(sales, map(date.fromisoformat, affected_weeks))
    baseline = (
        weekly_table.read(affected_weeks) if this_run else calendar_week_units(sales)
    )
    if affected_weeks:
        ledger = updates.settle(
            updates.init_ledger(sales).unionByName(updates_table.read(affected_weeks))
        )
        weekly_table.replace(
            calendar_week_units(updates.current_sales(ledger)), affected_weeks
        )
    return updates.changed_weeks(baseline, weekly_table.read(affected_weeks))


def publish_latest_forecast(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each SKU's latest valid forecast into the stored table ``current_forecasts``.

    Rows with a missing, infinite or negative weekly value never overwrite valid rows; they are
    quarantined in ``unpublishable_forecasts``.
    """
    output = output_folder(spark, output_dir, "publish_latest_forecast")
    saved_runs = read_table(spark, input_dir, SAVED_FORECASTS)
    saved_runs = saved_runs.select("sku_id", "run_id", *forecasts.weeks_of(saved_runs))
    is_valid = forecasts.is_publishable(saved_runs)
    quarantine(saved_runs.filter(~is_valid), output / "unpublishable_forecasts")
    forecast_table = StoredTable(output / "current_forecasts")
    forecast_table.merge(saved_runs.filter(is_valid), forecasts.latest_per_sku)
    return forecast_table.read()


def update_lateness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many days after a sale its corrections arrive, to tell when labels are final."""
    return updates.lateness_distribution(
        updates.filter_valid_updates(read_table(spark, input_dir, SALES_UPDATES))
    )
