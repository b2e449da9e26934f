"""Parse raw lines from delivered CSV files into typed rows and rejected records.

Both parsers keep every non-header line and add a rejection ``reason``, which is null for valid lines.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    get,
    lit,
    size,
    transform,
    when,
)

from shelfcast.functions.csv_fields import field_value, split_line
from shelfcast.functions.dates import day_from_text
from shelfcast.functions.numbers import parse_count, parse_price
from shelfcast.sources.schemas import PRICE_COLUMNS, SALES, TRAFFIC, TRAFFIC_COUNTS


def _split_lines(lines: DataFrame) -> DataFrame:
    records = lines.filter(~col("is_header")).drop("is_header")
    return records.withColumn("fields", split_line(col("line_text")))


def _parse_fields(
    fields: DataFrame, schema_error: Column, parse_exprs: Mapping[str, Column]
) -> DataFrame:
    parsed = fields.withColumns(
        {"data_date": day_from_text(col("data_date")), **parse_exprs}
    )
    reason = coalesce(
        when(col("fields").isNull(), "broken_quoting"),
        schema_error,
        when(col("data_date").isNull(), "bad_day"),
    )
    return parsed.withColumn("reason", reason)


def extract_sales_fields(lines: DataFrame) -> DataFrame:
    """Extract the first six fields of each sales line as strings, by position, ignoring the header."""
    return _split_lines(lines).withColumns(
        {
            name: field_value(get("fields", index))
            for index, name in enumerate(SALES.columns)
        }
    )


def parse_sales(lines: DataFrame) -> DataFrame:
    """Parse lines into ``file_name``, the typed sales columns, ``reason`` and ``line_text``."""
    parse_exprs = {
        "goods_num": parse_count(col("goods_num")),
        **{name: parse_price(col(name)) for name in PRICE_COLUMNS},
    }
    schema_error = when(size("fields") < len(SALES.columns), "too_few_fields")
    return _select_parsed_columns(
        _parse_fields(extract_sales_fields(lines), schema_error, parse_exprs),
        SALES.columns,
    )


def parse_traffic_headers(lines: DataFrame) -> DataFrame:
    """Return ``file_name, header, absent_columns``. The header is null if its quoting is malformed."""
    header = transform(split_line(col("line_text")), field_value)
    expected_columns = lit(TRAFFIC.columns)
    return (
        lines.filter("is_header")
        .select("file_name", header.alias("header"))
        .withColumn(
            "absent_columns",
            coalesce(array_except(expected_columns, "header"), expected_columns),
        )
    )


def parse_traffic(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse lines into ``file_name``, the typed traffic columns, ``reason`` and ``line_text``.

    Columns are matched by header name. ``headers`` should be the materialized output of
    :func:`parse_traffic_headers`, so Spark knows its size and can broadcast it if it is small.
    If it is too large, Spark splits the skewed join partitions caused by very large files.
    """
    positions = {
        f"at_{name}": array_position("header", name) - 1 for name in TRAFFIC.columns
    }
    layouts = headers.select(
        "file_name",
        array_size("header").alias("width"),
        *(position.cast("int").alias(name) for name, position in positions.items()),
    )
    fields = _split_lines(lines.join(layouts, "file_name")).withColumns(
        {name: field_value(get("fields", f"at_{name}")) for name in TRAFFIC.columns}
    )
    schema_error = when(col("width").isNull(), "broken_header").when(
        size("fields") != col("width"), "wrong_field_count"
    )
    parse_exprs = {name: parse_count(col(name)) for name in TRAFFIC_COUNTS}
    return _select_parsed_columns(
        _parse_fields(fields, schema_error, parse_exprs), TRAFFIC.columns
    )


def _select_parsed_columns(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """Select the output columns, keeping the raw line text only for rejected rows."""
    raw_text = when(col("reason").isNotNull(), col("line_text")).alias("line_text")
    return parsed.select("file_name", *columns, "reason", raw_text)


def filter_accepted_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("reason").isNull()).drop("reason", "line_text")


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("reason").isNotNull()).select(
        "file_name", "reason", "line_text"
    )
