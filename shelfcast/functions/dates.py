"""Helpers for dates, ``yyyyMMdd`` date keys, weeks and months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    expr,
    floor,
    lit,
    month,
    overlay,
    pmod,
    regexp_extract,
    replace,
    substring,
    trunc,
    when,
    year,
)

from shelfcast.periods import Period


def to_date_key(day: date) -> int:
    """Convert a date to its ``yyyyMMdd`` key. Valid keys sort chronologically."""
    return day.year * 10_000 + day.month * 100 + day.day


def date_from_valid_key(key_col: str) -> Column:
    """Convert an integer key that passed :func:`is_valid_date_key` to a date.

    Invalid keys roll over into an adjacent month instead of raising, so the expression is safe
    even if the optimizer evaluates it before that check.
    """
    month_offset = (
        f"int(({key_col} div 10000 - 1970) * 12 + {key_col} div 100 % 100 - 1)"
    )
    return expr(
        f"date_add(add_months(DATE '1970-01-01', {month_offset}), int({key_col} % 100) - 1)"
    )


def is_valid_date_key(key_col: str) -> Column:
    """Check whether an integer key has eight digits and represents a valid Gregorian date."""
    year_in_range = expr(f"{key_col} >= 10000101 AND {key_col} <= 99991231")
    month_in_range = expr(f"{key_col} % 10000 BETWEEN 101 AND 1231")
    day_always_valid = expr(f"{key_col} % 100 BETWEEN 1 AND 28")
    day_round_trips = dayofmonth(date_from_valid_key(key_col)) == col(key_col) % 100
    return year_in_range & month_in_range & (day_always_valid | day_round_trips)


def date_from_key(key_col: str) -> Column:
    """Convert an integer ``yyyyMMdd`` key to a date, or null if the key is invalid."""
    return when(is_valid_date_key(key_col), date_from_valid_key(key_col))


def key_from_date(date_col: Column) -> Column:
    """Convert a date column to an integer ``yyyyMMdd`` key."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def day_from_text(text: Column) -> Column:
    """Parse a strict ``yyyyMMdd`` string as a date. Return null for any other input."""
    digits = regexp_extract(text, r"\A[1-9][0-9]{7}\z", 0)
    dash = lit("-")
    return overlay(overlay(digits, dash, 7, 0), dash, 5, 0).try_cast("date")


def key_from_iso_date(text: Column) -> Column:
    """Convert an ISO date or timestamp to a string date key, without validation.

    For example, ``2017-12-05`` and ``2017-12-05 23:59:59`` both become ``20171205``.
    """
    return substring(replace(text, lit("-")), 1, 8)


def is_in_period(date_col: Column, period: Period) -> Column:
    return date_col.between(period.start, period.last)


def week_start(date_col: Column, origin: date) -> Column:
    """Truncate a date to the start of its week, where weeks begin on the weekday of ``origin``."""
    return date_sub(date_col, pmod(datediff(date_col, lit(origin)), lit(7)))


def week_number(date_col: Column, origin: date) -> Column:
    """Return the week number of a date, where week 1 begins on ``origin``."""
    return (floor(datediff(date_col, lit(origin)) / 7) + 1).cast("int")


def start_of_week_number(week_num: Column, origin: date) -> Column:
    """Return the start date of a week numbered by :func:`week_number`."""
    return date_add(lit(origin), (week_num - 1) * 7)


def month_start(date_col: Column) -> Column:
    return trunc(date_col, "month")


def label_week(lead_days: int) -> dict[str, Column]:
    """Return ``label_start`` and ``label_end`` (exclusive) for each ``anchor``'s target week."""
    return {
        "label_start": date_add("anchor", lead_days - 7),
        "label_end": date_add("anchor", lead_days),
    }
