"""Join and aggregation helpers that tolerate data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, inline, struct, xxhash64


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup`` table with one row per key.

    Spark broadcasts the lookup if its measured size is small. Otherwise adaptive query execution
    splits the skewed partitions of ``df`` across tasks. That requires both sides to come directly
    from a shuffle, which is not the case for a lookup just aggregated by the join keys.
    Repartitioning it by a different hash fixes this, at the cost of one more shuffle of the small side.
    """
    join_keys = [join_keys] if isinstance(join_keys, str) else list(join_keys)
    return df.join(lookup.repartition(xxhash64(*join_keys)), join_keys, how)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a DataFrame whose size Spark greatly underestimates.

    Spark's estimates assume that arrays have one element and that explode preserves the row count.
    """
    return df.hint("merge")


def with_report_totals(
    report: DataFrame, by: Sequence[str] = (), **totals: Column
) -> DataFrame:
    """Add group-level aggregates to every row of a small report, such as one with a row per week.

    Each ``by`` group is collected in a single task, so its row count must not grow with data volume.
    """
    groups = report.groupBy(*by).agg(
        collect_list(struct(*report.columns)).alias("_rows"),
        *(expr.alias(name) for name, expr in totals.items()),
    )
    return groups.select(inline("_rows"), *totals)
