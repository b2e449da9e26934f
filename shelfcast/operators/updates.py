"""Sales corrections. Each update is an ``upsert`` or ``delete`` of one SKU's sales for one day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from shelfcast.functions import dates
from shelfcast.operators.cleaning import filter_valid_dates, has_valid_date
from shelfcast.operators.joins import join_lookup, with_report_totals
from shelfcast.schedule import WEEK_ORIGIN
from shelfcast.sources.schemas import SALES, SALES_UPDATES

KEY = ("data_date", "sku_id")

# Updates with the same key are ordered by these columns; the latest takes precedence.
_PRECEDENCE = ("received_at", "update_id")


def sales_month() -> Column:
    """Return the month of a raw ``data_date``, used to partition the low-volume invalid updates."""
    return dates.month_start(dates.date_from_key("data_date"))


def sales_week() -> Column:
    """Return the week of a raw ``data_date``, used to partition the sales and update tables."""
    return dates.week_start(dates.date_from_key("data_date"), WEEK_ORIGIN)


def _rejection_reason(updates: DataFrame) -> Column:
    is_known_kind = coalesce(col("change_kind").isin("upsert", "delete"), lit(False))
    return (
        when(~is_known_kind, "unknown_change_kind")
        .when(col("sku_id").isNull(), "no_sku")
        .when(~has_valid_date(updates), "bad_day")
    )


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    return updates.filter(_rejection_reason(updates).isNull()).select(
        SALES_UPDATES.columns
    )


def filter_invalid_updates(updates: DataFrame) -> DataFrame:
    """Return the updates that fail validation, each with its rejection ``reason``."""
    return updates.withColumn("reason", _rejection_reason(updates)).filter(
        col("reason").isNotNull()
    )


def winners(updates: DataFrame, **tallies: Column) -> DataFrame:
    """Deduplicate valid ``updates`` to the latest per key, adding any aggregates in ``tallies``."""
    payload_cols = [
        name for name in updates.columns if name not in (*KEY, *_PRECEDENCE)
    ]
    return (
        updates.groupBy(*KEY)
        .agg(
            F.max(struct(*_PRECEDENCE, *payload_cols)).alias("winner"),
            *(agg_expr.alias(name) for name, agg_expr in tallies.items()),
        )
        .select(*KEY, "winner.*", *tallies)
    )


def get_superseding_updates(updates: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the latest update per key, unless ``applied`` already has it or a newer one.

    ``applied`` is either a ledger or the output of :func:`winners`.
    """
    version = struct(*_PRECEDENCE)
    applied_versions = applied.filter(isnotnull("update_id")).select(
        *KEY, version.alias("standing")
    )
    joined = winners(updates).join(applied_versions, list(KEY), "left")
    return joined.filter(isnull("standing") | (version > col("standing"))).drop(
        "standing"
    )


def init_ledger(sales: DataFrame) -> DataFrame:
    """Convert sales to a *ledger*, which also tracks the last update applied per SKU and day.

    Deletes are retained as tombstones. This makes applying updates idempotent and independent of
    order, so an older update never overwrites a newer one.
    """
    null_update_cols = {
        name: lit(None).cast(data_type)
        for name, data_type in SALES_UPDATES.raw_types.items()
        if name not in SALES.columns
    }
    return sales.withColumns(null_update_cols).select(SALES_UPDATES.columns)


def settle(entries: DataFrame) -> DataFrame:
    """Merge a union of ledger rows and valid updates, applying the latest update per key."""
    is_update = col("update_id").isNotNull()
    latest_updates = winners(entries.filter(is_update))
    unchanged = join_lookup(
        entries.filter(~is_update), latest_updates.select(*KEY), KEY, "left_anti"
    )
    return unchanged.unionByName(latest_updates).select(entries.columns)


def current_sales(ledger: DataFrame) -> DataFrame:
    """Return the ledger's current sales rows, excluding tombstones."""
    return ledger.filter(~col("change_kind").eqNullSafe("delete")).select(SALES.columns)


def changed_weeks(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two ``sku_id, week_start, units`` tables, treating a missing row as 0 units."""
    join_keys = ["sku_id", "week_start"]
    return (
        before.select(*join_keys, col("units").alias("units_before"))
        .join(
            after.select(*join_keys, col("units").alias("units_after")),
            join_keys,
            "full",
        )
        .na.fill(0, ["units_before", "units_after"])
        .filter(col("units_before") != col("units_after"))
    )


def lateness_distribution(updates: DataFrame) -> DataFrame:
    """Compute ``days_late, n_updates, cumulative_share`` over deduplicated valid updates.

    The cumulative window has one row per ``days_late`` value, so the date range bounds its size.
    """
    days_late = datediff(col("received_at").cast("date"), "data_date").alias(
        "days_late"
    )
    counts = (
        filter_valid_dates(updates)
        .select("update_id", days_late)
        .distinct()
        .groupBy("days_late")
        .agg(count("*").alias("n_updates"))
    )
    running_total = F.sum("n_updates").over(
        Window.partitionBy("all_updates").orderBy("days_late")
    )
    return with_report_totals(counts, all_updates=F.sum("n_updates")).select(
        "days_late",
        "n_updates",
        (running_total / col("all_updates")).alias("cumulative_share"),
    )
