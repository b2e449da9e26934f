"""Robust Mahalanobis distances from per-group minimum covariance determinant (MCD) estimates.

A group's MCD estimate is the mean and covariance of the fixed fraction of its rows whose covariance
has the smallest determinant, so it is not biased by the outliers it is meant to detect. It is
fitted with concentration steps (Rousseeuw and Van Driessen, 1999): select the rows closest to the
current estimate, refit on them, and repeat until the determinant stops decreasing.

Each step is a single pass over all groups. Rows are pre-aggregated into narrow distance bins before
the shuffle, which reduces a group of any size to a few hundred rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    hypot,
    isnull,
    lit,
    log1p,
    percentile,
    rint,
    sqrt,
    xxhash64,
)

from shelfcast.cluster import ship_package
from shelfcast.llm.scratch import MaterializedTable, ScratchSpace, skew_safe_join

_BINS_PER_UNIT = 32
_NORMAL_IQR = 1.349
_CONVERGENCE_TOLERANCE = 0.02
_MODEL_SCHEMA = "group long, centre array<double>, whitening array<double>, log_det double, settled boolean"


@dataclass(frozen=True)
class RobustFitConfig:
    """Settings for the MCD fit.

    ``support`` is the fraction of rows used for an estimate; the rest may all be outliers.

    ``floors`` holds a standard deviation per feature, whose square is added to the covariance
    diagonal. This regularisation keeps the covariance invertible, and tolerant of small deviations,
    when most rows have the same value.
    """

    floors: tuple[float, ...]
    support: float = 0.7
    min_rows: int = 60

    @property
    def features(self) -> range:
        return range(len(self.floors))

    @cached_property
    def consistency(self) -> float:
        """Consistency factor: a normal distribution's covariance over that of its central ``support``."""
        sq_distances = np.linspace(0, 20 * len(self.floors) + 40, 100_001)[1:]
        density = sq_distances ** (len(self.floors) / 2 - 1) * np.exp(-sq_distances / 2)
        in_support = np.cumsum(density) <= self.support * density.sum()
        return len(self.floors) / float(
            np.average(sq_distances[in_support], weights=density[in_support])
        )

    def concentrate(self, bins: pa.Table) -> pa.Table:
        """Refit a group's estimate on its closest distance bins, partially weighting the last one."""
        bins = bins.sort_by("ring")
        sums = np.array(bins["sums"].to_pylist())
        counts, n_features = sums[:, 0], len(self.floors)
        remaining_support = self.support * counts.sum() - (np.cumsum(counts) - counts)
        support_sums = np.clip(remaining_support / counts, 0, 1) @ sums
        centre = support_sums[1 : n_features + 1] / support_sums[0]
        moments = np.zeros((n_features, n_features))
        moments[np.triu_indices(n_features)] = (
            support_sums[n_features + 1 :] / support_sums[0]
        )
        covariance = moments + np.triu(moments, 1).T - np.outer(centre, centre)
        cholesky_factor = np.linalg.cholesky(
            self.consistency * covariance + np.diag(self.floors) ** 2
        )
        log_det = 2 * np.log(np.diag(cholesky_factor)).sum()
        return pa.table(
            {
                "group": bins["group"][:1],
                "centre": [centre],
                "whitening": [np.linalg.inv(cholesky_factor).ravel()],
                "log_det": [log_det],
                "settled": [
                    log_det > bins["log_det"][0].as_py() - _CONVERGENCE_TOLERANCE
                ],
            }
        )


def with_distances(
    df: DataFrame,
    keys: Sequence[str],
    fit_filter: Column,
    config: RobustFitConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add ``distance``, the robust Mahalanobis distance of the ``features`` array within its group.

    Estimates are fitted on the rows matching ``fit_filter``, grouped by ``keys``. A group with fewer
    than ``min_rows`` such rows falls back to the group without the last key, and so on. If the whole
    table has too few, the distance is null. Null is treated as a regular key value.
    """
    ship_package(df.sparkSession)
    levels = [_hash_group_keys(keys[:depth]) for depth in range(len(keys) + 1)]
    features_df = df.filter(fit_filter).select(
        explode(array(*levels)).alias("group"), "features"
    )
    models = scratch.save(_compute_initial_estimates(features_df, config), "estimates")
    while not models.rows.filter("not settled").isEmpty():
        models = scratch.save(
            _run_concentration_step(features_df, models, config), "estimates"
        )

    assigned_df = df.withColumn("group", lit(None).cast("long"))
    for level in levels:
        fitted_df = models.rows.select(
            col("group").alias("level"), col("group").alias("finer")
        )
        assigned_df = assigned_df.withColumn("level", level)
        assigned_df = skew_safe_join(
            assigned_df, fitted_df, "level", "left", at_most=models.count
        )
        assigned_df = assigned_df.withColumn("group", coalesce("finer", "group")).drop(
            "level", "finer"
        )
    assigned_df = _join_estimates(assigned_df, models.rows, models, config, "left")
    return assigned_df.select(
        *df.columns, sqrt(_squared_distance(config)).alias("distance")
    )


def _hash_group_keys(keys: Sequence[str]) -> Column:
    parts = [part for key in keys for part in (isnull(key), col(key))]
    return xxhash64(lit(len(keys)), *parts)


def _join_estimates(
    df: DataFrame,
    estimates_df: DataFrame,
    models: MaterializedTable,
    config: RobustFitConfig,
    how: str,
) -> DataFrame:
    # For the broadcast threshold, count each estimate as one narrow row per matrix row, plus overhead.
    return skew_safe_join(
        df, estimates_df, "group", how, at_most=models.count * (len(config.floors) + 2)
    )


def _squared_distance(config: RobustFitConfig) -> Column:
    def build_whitened_expr(row: int) -> str:
        offset = row * len(config.floors)
        terms = (
            f"whitening[{offset + i}] * (features[{i}] - centre[{i}])"
            for i in range(row + 1)
        )
        return " + ".join(terms)

    return expr(
        " + ".join(f"pow({build_whitened_expr(row)}, 2)" for row in config.features)
    )


def _compute_initial_estimates(
    features_df: DataFrame, config: RobustFitConfig
) -> DataFrame:
    """Initialise each group's estimate from its medians and interquartile ranges.

    Values are quantised to limit the number of distinct values held in memory.
    """
    steps = [floor / 4 for floor in config.floors]
    quartiles = [
        percentile(rint(col("features")[i] / step) * step, [0.25, 0.5, 0.75])
        for i, step in enumerate(steps)
    ]
    scales = [
        hypot((quartile[2] - quartile[0]) / _NORMAL_IQR, lit(floor))
        for quartile, floor in zip(quartiles, config.floors)
    ]
    whitening = [
        int(i == j) / scales[i] for i in config.features for j in config.features
    ]
    estimates_df = features_df.groupBy("group").agg(
        array(*(q[1] for q in quartiles)).alias("centre"),
        array(*whitening).alias("whitening"),
        lit(math.inf).alias("log_det"),
        lit(False).alias("settled"),
        count("*").alias("size"),
    )
    return estimates_df.filter(col("size") >= config.min_rows).drop("size")


def _run_concentration_step(
    features_df: DataFrame, models: MaterializedTable, config: RobustFitConfig
) -> DataFrame:
    """Run one concentration step for the groups that have not converged."""
    values = [col("features")[i] for i in config.features]
    terms = [
        lit(1.0),
        *values,
        *(a * b for a, b in combinations_with_replacement(values, 2)),
    ]
    distance_bin = F.floor(_BINS_PER_UNIT * log1p(_squared_distance(config)))
    updated_df = (
        _join_estimates(
            features_df, models.rows.filter("not settled"), models, config, "inner"
        )
        .groupBy("group", "log_det", distance_bin.alias("ring"))
        .agg(array(*map(F.sum, terms)).alias("sums"))
        .groupBy("group")
        .applyInArrow(lambda bins: config.concentrate(bins), _MODEL_SCHEMA)
    )
    return updated_df.unionByName(models.rows.filter("settled"))
