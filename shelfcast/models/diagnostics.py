"""Feature diagnostics: coverage, label correlation, redundancy and drift."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    split,
    stddev_pop,
    try_divide,
    when,
)

from shelfcast.functions.literals import create_grid_df, unpivot_sql_rows
from shelfcast.functions.statistics import correlation, varies
from shelfcast.models import least_squares, matrices
from shelfcast.operators import features
from shelfcast.operators.examples import LABEL, Examples
from shelfcast.operators.windows import in_window
from shelfcast.periods import TrailingWindows
from shelfcast.schedule import Phase


def compute_feature_coverage(
    totals: DataFrame, universe: DataFrame, windows: TrailingWindows
) -> DataFrame:
    """Count listed SKUs with no sales, and sold SKUs missing each feature group, per window.

    ``totals`` is the output of :func:`shelfcast.operators.features.listed_sku_totals`.
    """

    def build_missing_predicates(weeks: int) -> dict[str, str]:
        exprs = features.feature_expressions(weeks)
        season_sum = " + ".join(exprs[f"season_{code}"] for code in features.SEASONS)
        return {
            "n_no_promotion": f"{exprs['promote_price_mean']} = 0",
            "n_no_clicks": f"{exprs['total_click']} = 0",
            "n_no_buyers": f"{exprs['sales_uv']} = 0",
            "n_no_season": f"{season_sum} = 0",
        }

    metric_cols = list(build_missing_predicates(windows.lengths[0]))
    window_flags = unpivot_sql_rows(
        {
            "window_weeks": weeks,
            "n_rows": in_window("n_rows", weeks),
            **build_missing_predicates(weeks),
        }
        for weeks in windows.lengths
    )
    counts_df = (
        totals.select("anchor", window_flags)
        .where(col("n_rows") > 0)
        .groupBy("anchor", "window_weeks")
        .agg(
            count("*").alias("n_sold"),
            *(count_if(name).alias(name) for name in metric_cols),
        )
    )
    grid_df = create_grid_df(
        universe.sparkSession, anchor=windows.anchors, window_weeks=windows.lengths
    )
    return (
        grid_df.join(counts_df, grid_df.columns, "left")
        .na.fill(0)
        .withColumn("n_skus", universe.select(count("*")).scalar())
        .withColumn("n_unsold", col("n_skus") - col("n_sold"))
        .select(*grid_df.columns, "n_skus", "n_unsold", *metric_cols)
    )


def _group_by_feature(examples: Examples, phase: Phase) -> GroupedData:
    """Explode the phase's features into labelled ``value`` rows; group by horizon and ``index``."""
    values = posexplode("features").alias("index", "value")
    return (
        examples.of(phase).select("horizon", LABEL, values).groupBy("horizon", "index")
    )


def _with_feature_names(stats_df: DataFrame, names: Sequence[str]) -> DataFrame:
    name = get(split(lit(",".join(names)), ","), "index")
    return stats_df.withColumn("index", name).withColumnRenamed("index", "feature_name")


def compute_label_correlations(examples: Examples) -> DataFrame:
    """Compute the non-zero count and label correlation per horizon and feature on training data."""
    stats_df = _group_by_feature(examples, Phase.TRAIN).agg(
        count_if(col("value") != 0).alias("n_nonzero"),
        correlation("value", LABEL).alias("correlation"),
    )
    return _with_feature_names(stats_df, examples.feature_names)


def compute_feature_drift(examples: Examples) -> DataFrame:
    """Compute each feature's mean shift since training, per horizon, in standard deviations."""
    stddev = when(varies("value"), stddev_pop("value")).otherwise(0.0)
    train_stats = _group_by_feature(examples, Phase.TRAIN).agg(
        avg("value").alias("train_mean"), stddev.alias("train_std")
    )
    predict_stats = _group_by_feature(examples, Phase.PREDICT).agg(
        avg("value").alias("predict_mean")
    )
    shift = try_divide(col("predict_mean") - col("train_mean"), "train_std")
    drift_df = train_stats.join(predict_stats, ["horizon", "index"]).withColumn(
        "mean_shift", shift
    )
    return _with_feature_names(drift_df, examples.feature_names)


def compute_feature_correlations(examples: Examples) -> DataFrame:
    """Compute pairwise feature correlations over the training rows of all horizons."""
    names = examples.feature_names
    pairs = pd.DataFrame(
        map(sorted, combinations(names, 2)), columns=["feature_a", "feature_b"]
    )

    def extract_correlations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch[matrices.MATRIX_COLUMN]:
                matrix = least_squares.Factor(data).correlations()
                yield pairs.assign(correlation=matrix[np.triu_indices(len(names), 1)])

    factor_df = least_squares.factors(examples.of(Phase.TRAIN), [], ["features"])
    return factor_df.mapInPandas(
        extract_correlations, "feature_a string, feature_b string, correlation double"
    )
