"""Units sold per SKU and day, week or period.

*Units* are the sum of ``goods_num``, including duplicate rows and returns, with nulls treated as 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, coalesce, col, count, expr, lit

from shelfcast.functions import dates
from shelfcast.functions.literals import sql_literal, unpivot_sql_rows
from shelfcast.functions.numbers import zero_if_null, sum_columns, sum_or_zero
from shelfcast.operators.catalog import reindex_to_universe
from shelfcast.operators.cleaning import filter_valid_dates
from shelfcast.operators.joins import disable_broadcast
from shelfcast.operators.windows import date_bucket_start
from shelfcast.periods import Period, Weeks
from shelfcast.schedule import WEEK_ORIGIN

# A task that reads only a few days produces sparse partial aggregates. Above this many sum columns,
# shuffle narrow per-date-bucket sums instead and build the wide rows after the shuffle.
_MAX_SHUFFLED_SUMS = 10


def daily_units(sales: DataFrame, *periods: Period, key: str = "sku_id") -> DataFrame:
    """Return ``key, data_date, units`` for the days that have sales rows."""
    valid_sales = filter_valid_dates(sales, *periods).filter(col(key).isNotNull())
    return valid_sales.groupBy(key, "data_date").agg(
        sum_or_zero("goods_num").alias("units")
    )


def weekly_units(sales: DataFrame, weeks: Weeks) -> DataFrame:
    """Return ``sku_id, week, units`` for the ``weeks`` that have sales rows, numbered from 1."""
    valid_sales = filter_valid_dates(sales, weeks.period).filter(
        col("sku_id").isNotNull()
    )
    week = dates.week_number(col("data_date"), weeks.start).alias("week")
    return valid_sales.groupBy("sku_id", week).agg(
        sum_or_zero("goods_num").alias("units")
    )


def calendar_week_units(sales: DataFrame, origin: date = WEEK_ORIGIN) -> DataFrame:
    """Return ``sku_id, week_start, row_count, units`` over all dates."""
    valid_sales = filter_valid_dates(sales).filter(col("sku_id").isNotNull())
    week_start = dates.week_start(col("data_date"), origin).alias("week_start")
    return valid_sales.groupBy("sku_id", week_start).agg(
        count("*").alias("row_count"), sum_or_zero("goods_num").alias("units")
    )


def week_periods(weeks: Weeks, prefix: str = "week") -> dict[str, Period]:
    """Map the column names ``week1, week2, ...`` to their weekly periods."""
    return {
        f"{prefix}{number}": period
        for number, period in zip(weeks.numbers, weeks.periods)
    }


def sum_by_period(
    facts: DataFrame, periods: Mapping[str, Period], key: str, measure: str
) -> DataFrame:
    """Sum ``measure`` into one column per period, for each ``key`` with rows in any period.

    A sum is null if the key has no rows in that period. The periods may overlap.
    """
    amounts = (
        filter_valid_dates(facts, *periods.values())
        .filter(col(key).isNotNull())
        .select(
            key, col("data_date").alias("day"), zero_if_null(measure).alias("amount")
        )
    )
    if len(periods) > _MAX_SHUFFLED_SUMS:
        date_bucket = date_bucket_start("day", periods.values()).alias("day")
        amounts = (
            amounts.groupBy(key, date_bucket)
            .agg(*sum_columns(["amount"]))
            .repartition(key)
        )

    def build_period_sum(name: str, period: Period) -> Column:
        in_period = (
            f"day >= {sql_literal(period.start)} AND day < {sql_literal(period.end)}"
        )
        return expr(f"sum(if({in_period}, amount, NULL)) AS {name}")

    return amounts.groupBy(key).agg(*starmap(build_period_sum, periods.items()))


def sum_units_by_period(sales: DataFrame, periods: Mapping[str, Period]) -> DataFrame:
    """Sum units per SKU and period using :func:`sum_by_period`."""
    return sum_by_period(sales, periods, "sku_id", "goods_num")


def sum_listed_units_by_period(
    sales: DataFrame, universe: DataFrame, periods: Mapping[str, Period]
) -> DataFrame:
    """Return :func:`sum_units_by_period` for every listed SKU, with 0 where nothing was sold."""
    aligned = reindex_to_universe(sum_units_by_period(sales, periods), universe)
    return aligned.selectExpr(
        "sku_id", *(f"coalesce({name}, 0) AS {name}" for name in periods)
    )


def with_anchor_period_units(
    skus: DataFrame,
    sales: DataFrame,
    anchors: Iterable[date],
    get_periods: Callable[[date], Mapping[str, Period]],
) -> DataFrame:
    """Expand ``skus`` by ``anchor``, adding units sold in each period of ``get_periods(anchor)``.

    As in :func:`sum_by_period`, a period without sales rows gives null.
    """
    periods: dict[str, Period] = {}
    anchor_rows = []
    for index, anchor in enumerate(anchors):
        periods |= {
            f"{name}_{index}": period for name, period in get_periods(anchor).items()
        }
        columns = {name: f"{name}_{index}" for name in get_periods(anchor)}
        anchor_rows.append({"anchor": sql_literal(anchor), **columns})
    wide_df = skus.join(sum_units_by_period(sales, periods), "sku_id", "left")
    return wide_df.select(*skus.columns, unpivot_sql_rows(anchor_rows))


def build_weekly_series(
    facts: DataFrame, weeks: Weeks, key: str, measure: str
) -> DataFrame:
    """Build ``series``, a zero-filled array of weekly sums, per ``key`` with rows in ``weeks``."""
    periods = week_periods(weeks)
    elements_sql = ", ".join(f"coalesce({week}, 0)" for week in periods)
    weekly_sums = sum_by_period(facts, periods, key, measure)
    return weekly_sums.selectExpr(key, f"array({elements_sql}) AS series")


def build_sku_weekly_series(
    sales: DataFrame, universe: DataFrame, weeks: Weeks
) -> DataFrame:
    """Return ``sku_id, series`` for every listed SKU: an array of its units in each week."""
    sku_series = disable_broadcast(
        build_weekly_series(sales, weeks, "sku_id", "goods_num")
    )
    zeros = array_repeat(lit(0), weeks.count)
    return reindex_to_universe(sku_series, universe).withColumn(
        "series", coalesce("series", zeros)
    )
