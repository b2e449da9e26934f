"""Tests for column expressions against plain Python results. Malformed inputs are synthetic."""

import csv
import io
import math
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, size, transform

from shelfcast.functions import csv_fields, dates, numbers

INF, NAN = math.inf, math.nan


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def python_day(key: int | None) -> date | None:
    try:
        return (
            date(key // 10_000, key // 100 % 100, key % 100) if key >= 10**7 else None
        )
    except (TypeError, ValueError):
        return None


def test_parses_only_valid_date_keys(spark):
    years = (999, 1000, 1582, 1900, 2000, 2016, 2017, 9999, 10_000)
    keys = [year * 10_000 + month_day for year in years for month_day in range(1400)]
    keys += [None, 0, -20170101, 201712, 2**31 - 1, -(2**31)]
    expected = list(map(python_day, keys))
    assert (
        evaluate(spark, lambda _: dates.date_from_key("value"), keys, "int") == expected
    )
    assert evaluate(spark, dates.day_from_text, map(str, keys)) == expected


def test_date_parsing_requires_exact_format(spark):
    texts = ["20171205", " 20171205", "20171205\n", "2017-12-05", "201712051"]
    texts += ["２０１７１２０５", "", None]
    assert (
        evaluate(spark, dates.day_from_text, texts) == [date(2017, 12, 5)] + [None] * 7
    )


def test_week_functions_handle_dates_before_origin(spark):
    origin = date(2017, 3, 1)
    days = [
        date(2017, 2, 21),
        date(2017, 2, 28),
        origin,
        date(2017, 3, 7),
        date(2017, 3, 8),
    ]
    week_starts = evaluate(
        spark, lambda day: dates.week_start(day, origin), days, "date"
    )
    assert week_starts == [
        date(2017, 2, 15),
        date(2017, 2, 22),
        origin,
        origin,
        date(2017, 3, 8),
    ]
    week_numbers = evaluate(
        spark, lambda day: dates.week_number(day, origin), days, "date"
    )
    assert week_numbers == [-1, 0, 1, 1, 2]


def test_parses_and_formats_prices(spark):
    valid = {
        "1,200.5": "1200.50",
        " 2.675 ": "2.68",
        "-0.005": "-0.01",
        "+7": "7.00",
        ", 1,,2": "12.00",
        "0.004" + "9" * 60: "0.00",
        "9" * 15 + ".995": "1" + "0" * 15 + ".00",
    }
    assert evaluate(spark, numbers.parse_price, valid) == list(
        map(Decimal, valid.values())
    )
    formatted = evaluate(
        spark, lambda raw: numbers.format_price(numbers.parse_price(raw)), valid
    )
    assert formatted == list(valid.values())
    invalid = [
        None,
        "",
        "NaN",
        "1 200.50",
        "1e3",
        ".5",
        "5.",
        "\t1",
        "1\n",
        "9" * 16,
        "٣",
    ]
    assert set(evaluate(spark, numbers.parse_price, invalid)) == {None}


def test_parses_counts(spark):
    texts = ["+3", "-0", "9" * 18, "9" * 19, " 1", "1.0", "1,000", None]
    assert (
        evaluate(spark, numbers.parse_count, texts) == [3, 0, 10**18 - 1] + [None] * 5
    )


def test_clipping_preserves_null_and_nan(spark):
    values = [-1.0, 1.0, 3.0, INF, -INF, NAN, None]
    floored = evaluate(spark, numbers.not_negative, values, "double")
    assert floored == pytest.approx([0, 1, 3, INF, 0, NAN, None], nan_ok=True)
    capped = evaluate(
        spark, lambda value: numbers.clip_upper(value, lit(2.0)), values, "double"
    )
    assert capped == pytest.approx([-1, 1, 2, 2, -INF, NAN, None], nan_ok=True)


@settings(max_examples=10, deadline=None)
@given(
    records=st.lists(st.lists(st.text('a ,"\\é😀'), min_size=2), min_size=20),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_fields_round_trip(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)

    def parse_fields(line):
        return transform(csv_fields.split_line(line), csv_fields.field_value)

    expected = [[field or None for field in record] for record in records]
    assert evaluate(spark, parse_fields, buffer.getvalue().splitlines()) == expected


def test_split_line_returns_null_for_malformed_quoting(spark):
    lines = ['a"b', '"a', '"a"b', 'a, "b"', '"a" ,b', '"""', 'a,"b""']
    assert evaluate(spark, csv_fields.split_line, lines) == [None] * len(lines)


def test_splits_very_long_lines_without_truncation(spark):
    lines = ['"' + 'x"",' * 200_000 + '",end', '"x",' * 200_000 + "end"]
    assert evaluate(spark, lambda line: size(csv_fields.split_line(line)), lines) == [
        2,
        200_001,
    ]
