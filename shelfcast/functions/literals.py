"""Helpers for building literal arrays and rows from job parameters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def sql_literal(value: int | date) -> str:
    return f"DATE '{value.isoformat()}'" if isinstance(value, date) else f"{value:d}"


def literal_array(values: Iterable[int | date]) -> Column:
    """Build an array literal in a single JVM call, regardless of its length."""
    return F.expr(f"array({', '.join(map(sql_literal, values))})")


def explode_literals(values: Iterable[int | date]) -> Column:
    """Explode each row into one row per value, without a join or shuffle."""
    return explode(literal_array(values))


def unpivot_sql_rows(row_exprs: Iterable[Mapping[str, str | int]]) -> Column:
    """Unpivot a wide row into multiple rows, each a mapping of column name to SQL expression."""
    structs = (
        ", ".join(f"{expr} AS {name}" for name, expr in row.items())
        for row in row_exprs
    )
    return inline(
        F.expr(f"array({', '.join(f'struct({fields})' for fields in structs)})")
    )


def expand_rows(df: DataFrame, **dimensions: Iterable[int | date]) -> DataFrame:
    """Add a column per keyword argument, repeating each row for every combination of values."""
    for column, values in dimensions.items():
        df = df.withColumn(column, explode_literals(values))
    return df


def create_grid_df(
    spark: SparkSession, **dimensions: Iterable[int | date]
) -> DataFrame:
    """Build the Cartesian product of ``dimensions``, so reports include rows that have no data."""
    return expand_rows(spark.range(1, numPartitions=1).drop("id"), **dimensions)


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from small, model-sized results, using Arrow to avoid Python tasks."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
