"""Intermediate tables materialized to shared storage, and size-aware joins."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from shelfcast.operators.joins import join_lookup
from shelfcast.sources.files import Location
from shelfcast.sources.workspace import new_folder, session_setting

# With a few numeric columns, this many rows take up tens of megabytes.
BROADCAST_ROWS = 500_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass
class MaterializedTable:
    """A table written to storage, so it can be re-read without the executors that computed it."""

    rows: DataFrame
    folder: Location

    @cached_property
    def count(self) -> int:
        return self.rows.count()


def save(df: DataFrame, label: str, *, dictionary: bool = True) -> MaterializedTable:
    """Materialize ``df`` as Parquet for the application's lifetime and clean up its shuffle files.

    High-cardinality numeric data is faster to write and read with ``dictionary`` encoding disabled.
    """
    spark = df.sparkSession
    folder = new_folder(spark, label)
    writer = (
        df.write if dictionary else df.write.option("parquet.enable.dictionary", False)
    )
    with session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        writer.parquet(str(folder), compression="zstd")
    folder.remove_at_exit()
    return MaterializedTable(spark.read.schema(df.schema).parquet(str(folder)), folder)


class ScratchSpace(ExitStack):
    """Context manager that deletes its saved tables on exit."""

    def save(
        self, df: DataFrame, label: str, *, dictionary: bool = True
    ) -> MaterializedTable:
        table = save(df, label, dictionary=dictionary)
        self.callback(table.folder.remove)
        return table


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: str | Sequence[str],
    how: str,
    *,
    at_most: int,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a narrow ``lookup_df`` of up to ``at_most`` rows.

    A small lookup table is broadcast. Otherwise both sides are shuffled and hot keys are split.
    """
    join_keys = [join_keys] if isinstance(join_keys, str) else list(join_keys)
    if at_most <= BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), join_keys, how)
    return join_lookup(df, lookup_df, join_keys, how)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
