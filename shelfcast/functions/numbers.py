"""Price, count and arithmetic expressions that never raise on dirty data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    isnan,
    lit,
    replace,
    rint,
    trim,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)

# The digit limits ensure that accepted values fit in MONEY and BIGINT, respectively.
_PRICE_PATTERN = r"\A[+-]?[0-9]{1,15}(?:\.[0-9]+)?\z"
_COUNT_PATTERN = r"\A[+-]?[0-9]{1,18}\z"


def parse_price(text: Column) -> Column:
    """Parse a price such as ``' 1,200.5'``, or return null if it is invalid.

    The result is rounded to cents, with ties rounded away from zero.
    """
    cleaned = trim(replace(text, lit(",")))
    return when(cleaned.rlike(_PRICE_PATTERN), cleaned.try_cast(MONEY))


def format_price(price: Column) -> Column:
    """Format a price with two decimal places and no thousands separators."""
    return price.cast(MONEY).cast("string")


def parse_count(text: Column) -> Column:
    """Parse a signed integer with no surrounding whitespace. Return null for any other input."""
    return when(text.rlike(_COUNT_PATTERN), text.try_cast("bigint"))


def to_cents(price: Column) -> Column:
    """Convert a price to whole cents, stored as a double.

    Integer-valued doubles sum exactly in any order until the total exceeds 2**53, and they are
    much cheaper to aggregate than high-precision decimals.
    """
    return rint(price.cast("double") * 100)


def line_revenue(units: Column, price: Column) -> Column:
    """Multiply units by price, returning an exact ``MONEY_TOTAL``."""
    return units.cast(DecimalType(19, 0)) * price


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return zero_if_null(F.sum(value))


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Aggregate each column as in :func:`sum_or_zero`, keeping its original name."""
    return [expr(f"coalesce(sum({column}), 0) AS {column}") for column in columns]


def divide_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if either is null or the denominator is 0."""
    return zero_if_null(try_divide(numerator, denominator))


def is_finite(value: Column) -> Column:
    """Check that a value is not null, NaN or infinite. Spark orders NaN above infinity."""
    return value.isNotNull() & (F.abs(value) < float("inf"))


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def finite_or_zero(value: Column) -> Column:
    return zero_if_null(finite_or_null(value))


def not_negative(value: Column) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return when(value < 0, 0).otherwise(value)


def clip_upper(value: Column, cap: Column) -> Column:
    """Clip values to at most ``cap``, preserving null and NaN. A null cap has no effect."""
    return when((value > cap) & ~isnan(value), cap).otherwise(value)
