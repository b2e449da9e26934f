"""Aggregate many overlapping trailing windows in a single pass over a fact table.

The window boundaries split the calendar into *date buckets*, each entirely inside or outside any
given window. Facts are pre-aggregated per bucket before the first shuffle, which also reduces skew
from hot keys. Only these partial sums are then exploded across their anchors.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, date_sub, datediff, expr, get, lit

from shelfcast.functions.literals import literal_array, explode_literals
from shelfcast.periods import Period, TrailingWindows, period_boundaries


def date_bucket_start(date_col: Column | str, periods: Iterable[Period]) -> Column:
    """Truncate a date to the start of its bucket, which falls in exactly the same ``periods``."""
    boundaries = period_boundaries(periods)
    lengths = ((end - start).days for start, end in pairwise(boundaries))
    bucket_offsets = literal_array(
        offset for length in lengths for offset in range(length)
    )
    offset = get(bucket_offsets, datediff(date_col, lit(boundaries[0])))
    return date_sub(date_col, coalesce(offset, lit(0)))


def in_window(measure: str, weeks: int) -> str:
    """Return the column name of a measure or feature for the given window length."""
    return f"{measure}_window_size_{weeks}"


def window_totals(
    partial_sums: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    windows: TrailingWindows,
    first_date_col: str = "data_date",
    last_date_col: str = "data_date",
) -> DataFrame:
    """Sum ``measures`` per key, anchor and window length, into columns named by :func:`in_window`.

    An input row is included only if its date range is entirely within the window. The output has a
    row for each key and anchor whose longest window is non-empty. All rows for a key go to a single
    task, so ``partial_sums`` must be pre-aggregated by key and day or date bucket.
    """

    def starts_in_window(weeks: int) -> str:
        return f"datediff(anchor, {first_date_col}) <= {7 * weeks}"

    agg_exprs = (
        expr(
            f"sum(if({starts_in_window(weeks)}, {name}, 0)) AS {in_window(name, weeks)}"
        )
        for weeks in windows.lengths
        for name in measures
    )
    return (
        partial_sums.na.fill(0, list(measures))
        .repartition(*keys)
        .withColumn("anchor", explode_literals(windows.anchors))
        .filter(
            f"{starts_in_window(max(windows.lengths))} AND {last_date_col} < anchor"
        )
        .groupBy("anchor", *keys)
        .agg(*agg_exprs)
    )
