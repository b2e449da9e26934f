"""Read the shop's source tables from an input directory.

Each table is stored as ``<name>.parquet`` or ``<name>.csv``, either a single file or a directory
of part files. Jobs that accept ``paths`` use it to override individual table locations, for
example to read the output of an upstream job.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.cluster import run_concurrently
from shelfcast.sources import schemas
from shelfcast.sources.csv_tables import read_csv
from shelfcast.sources.files import Location
from shelfcast.sources.schemas import Table


def locate_table(spark: SparkSession, input_dir: str, table: Table) -> Location:
    for extension in ("parquet", "csv"):
        if (
            source := Location(spark, f"{input_dir}/{table.name}.{extension}")
        ).exists():
            return source
    raise FileNotFoundError(
        f"{input_dir} holds neither {table.name}.parquet nor {source.name}"
    )


def _is_parquet(source: Location) -> bool:
    """Detect Parquet by extension, falling back to the first file's extension for a directory."""
    if source.name.endswith((".parquet", ".csv")) or not source.is_folder():
        return source.name.endswith(".parquet")
    return any(_is_parquet(source / name) for name in source.names()[:1])


def read_table(
    spark: SparkSession,
    input_dir: str,
    table: Table,
    paths: Mapping[str, str] | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Read all columns of a table, raising if a required column is missing.

    If ``strict``, also raise on malformed CSV records or values that fail to parse.
    """
    if unknown_tables := set(paths or ()) - {
        known.name for known in _TABLES_BY_ROLE.values()
    }:
        raise ValueError(
            f"paths are given for unknown tables: {', '.join(sorted(unknown_tables))}"
        )
    path = (paths or {}).get(table.name)
    source = Location(spark, path) if path else locate_table(spark, input_dir, table)
    if _is_parquet(source):
        df = spark.read.parquet(str(source))
    else:
        df = read_csv(source, table.raw_types, strict=strict)
    required_cols = (
        name for name in table.columns if name not in schemas.OPTIONAL_COLUMNS
    )
    schemas.require_columns(table.name, df.columns, required_cols)
    return df


def read_tables(
    spark: SparkSession,
    input_dir: str,
    *tables: Table,
    paths: Mapping[str, str] | None = None,
    strict: bool = False,
) -> list[DataFrame]:
    """Read multiple tables with :func:`read_table`, listing their files concurrently."""
    read = partial(read_table, spark, input_dir, paths=paths, strict=strict)
    return run_concurrently(spark, (partial(read, table) for table in tables))


def stream_table(
    spark: SparkSession, input_dir: str, table: Table, options: Mapping[str, object]
) -> DataFrame:
    """Read a Parquet table as a stream that picks up new part files as they arrive."""
    source = Location(spark, f"{input_dir}/{table.name}.parquet")
    if not source.exists():
        raise FileNotFoundError(
            f"only Parquet tables can be streamed, and there is no {source}"
        )
    schema = (
        read_table(spark, input_dir, table).schema
        if source.names()
        else table.raw_schema
    )
    reader = spark.readStream.schema(schema).options(**options)
    # The streaming file source rejects a single-file path but accepts a glob that matches it.
    return reader.parquet(
        str(source) if source.is_folder() else f"{input_dir}/{{{source.name}}}"
    )


@dataclass(frozen=True)
class Extracts:
    """The six input tables of a forecast run, raw or prepared."""

    universe: DataFrame
    sales: DataFrame
    traffic: DataFrame
    promotions: DataFrame
    goods: DataFrame
    relation: DataFrame | None = None

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        input_dir: str,
        paths: Mapping[str, str] | None = None,
        *,
        with_relation: bool = True,
        strict: bool = False,
    ) -> Extracts:
        roles = [
            role for role in _TABLES_BY_ROLE if with_relation or role != "relation"
        ]
        tables = read_tables(
            spark,
            input_dir,
            *map(_TABLES_BY_ROLE.get, roles),
            paths=paths,
            strict=strict,
        )
        return cls(**dict(zip(roles, tables)))

    def tables(self) -> dict[Table, DataFrame]:
        return {table: getattr(self, role) for role, table in _TABLES_BY_ROLE.items()}


_TABLES_BY_ROLE = {
    "universe": schemas.UNIVERSE,
    "relation": schemas.RELATION,
    "sales": schemas.SALES,
    "traffic": schemas.TRAFFIC,
    "promotions": schemas.PROMOTIONS,
    "goods": schemas.GOODS,
}
