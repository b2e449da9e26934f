"""Type conversion and validation for raw columns.

Each step skips conversion if the column already has the target type. Other operators therefore
accept both raw and prepared tables, and clean only the rows and columns that they use.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType

from shelfcast.functions import dates
from shelfcast.functions.numbers import MONEY, parse_price
from shelfcast.periods import Period, merge_periods
from shelfcast.sources.schemas import MONTH_PARTITION, PRICE_COLUMNS, PROMOTION_TIMES


def _is_date_column(df: DataFrame, column: str) -> bool:
    return df.schema[column].dataType == DateType()


def has_valid_date(facts: DataFrame) -> Column:
    """Check whether ``data_date`` is a valid calendar date. The result is never null."""
    data_date = col("data_date")
    if _is_date_column(facts, "data_date"):
        return data_date.isNotNull()
    return data_date.isNotNull() & dates.is_valid_date_key("data_date")


def _in_any_range(column: str, ranges: Iterable[tuple[object, object]]) -> Column:
    return reduce(or_, (col(column).between(*bounds) for bounds in ranges), lit(False))


def _filter_date_ranges(
    facts: DataFrame, ranges: Sequence[tuple[date, date]]
) -> DataFrame:
    """Keep rows whose stored ``data_date`` falls in any of the inclusive ``ranges``, unchanged.

    Columns are compared in their stored type to allow predicate pushdown.
    """
    if MONTH_PARTITION in facts.columns:
        month_ranges = [(first.replace(day=1), last) for first, last in ranges]
        facts = facts.filter(_in_any_range(MONTH_PARTITION, month_ranges))
    if not _is_date_column(facts, "data_date"):
        ranges = [
            (dates.to_date_key(first), dates.to_date_key(last))
            for first, last in ranges
        ]
    return facts.filter(_in_any_range("data_date", ranges))


def filter_by_weeks(facts: DataFrame, week_starts: Iterable[date]) -> DataFrame:
    """Keep rows whose stored ``data_date`` falls in one of the weeks, without parsing it."""
    ordinals = {start.toordinal() for start in week_starts}
    starts = sorted(day for day in ordinals if day - 7 not in ordinals)
    ends = sorted(
        min(day + 6, date.max.toordinal())
        for day in ordinals
        if day + 7 not in ordinals
    )
    return _filter_date_ranges(
        facts, [tuple(map(date.fromordinal, bounds)) for bounds in zip(starts, ends)]
    )


def filter_valid_dates(facts: DataFrame, *periods: Period) -> DataFrame:
    """Keep rows with a valid ``data_date``, within ``periods`` if given, and parse it as a date."""
    if periods:
        facts = _filter_date_ranges(
            facts, [(period.start, period.last) for period in merge_periods(periods)]
        )
    valid_df = facts.filter(has_valid_date(facts))
    if _is_date_column(facts, "data_date"):
        return valid_df
    return valid_df.withColumn("data_date", dates.date_from_valid_key("data_date"))


def filter_invalid_dates(facts: DataFrame) -> DataFrame:
    """Return the rows that :func:`filter_valid_dates` always rejects, unchanged."""
    return facts.filter(~has_valid_date(facts))


def _price_as_money(sales: DataFrame, column: str) -> Column:
    price = col(column)
    return price if sales.schema[column].dataType == MONEY else parse_price(price)


def with_parsed_prices(
    sales: DataFrame, columns: Sequence[str] = PRICE_COLUMNS
) -> DataFrame:
    """Parse prices as ``MONEY``. Invalid ones become null, as the units still count as demand."""
    return sales.withColumns(
        {column: _price_as_money(sales, column) for column in columns}
    )


def has_invalid_price(sales: DataFrame) -> Column:
    """Check whether either price of a sales row is missing or unparseable."""
    paid_price, list_price = (
        _price_as_money(sales, column) for column in PRICE_COLUMNS
    )
    return paid_price.isNull() | list_price.isNull()


def parse_promotion_dates(promotions: DataFrame) -> list[Column]:
    """Return the promotion start and end dates; null where a timestamp is unparseable."""
    return [
        (
            col(column)
            if _is_date_column(promotions, column)
            else dates.day_from_text(dates.key_from_iso_date(col(column)))
        )
        for column in PROMOTION_TIMES
    ]


def with_promotion_dates(promotions: DataFrame) -> DataFrame:
    """Replace the start and end times with the dates from :func:`parse_promotion_dates`."""
    return promotions.withColumns(
        dict(zip(PROMOTION_TIMES, parse_promotion_dates(promotions)))
    )


def has_invalid_promotion_date(promotions: DataFrame) -> Column:
    """Check whether the start or end of a promotion is missing or unparseable."""
    start, end = parse_promotion_dates(promotions)
    return start.isNull() | end.isNull()
