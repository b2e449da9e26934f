"""Training and inference examples for the demand models."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff

from shelfcast.functions import dates
from shelfcast.functions.literals import explode_literals
from shelfcast.functions.numbers import sum_or_zero
from shelfcast.operators import features
from shelfcast.operators.catalog import reindex_to_universe
from shelfcast.operators.cleaning import filter_valid_dates
from shelfcast.operators.windows import date_bucket_start
from shelfcast.periods import TrailingWindows
from shelfcast.schedule import Phase, Schedule
from shelfcast.sources.extracts import Extracts
from shelfcast.sources.workspace import cached

LABEL = "label_units"


def build_labels(
    sales: DataFrame, universe: DataFrame, schedule: Schedule, *phases: Phase
) -> DataFrame:
    """Return ``sku_id, anchor, label_units``: units per listed SKU in each anchor's label week."""
    anchors = schedule.windows(*phases).anchors
    days_ahead = datediff("data_date", "anchor")
    label_weeks = list(map(schedule.label_week, anchors))
    labels = (
        filter_valid_dates(sales, *label_weeks)
        .groupBy(
            "sku_id", date_bucket_start("data_date", label_weeks).alias("data_date")
        )
        .agg(F.sum("goods_num").alias("goods_num"))
        .withColumn("anchor", explode_literals(anchors))
        .filter(days_ahead.between(schedule.lead_days - 7, schedule.lead_days - 1))
        .groupBy("sku_id", "anchor")
        .agg(sum_or_zero("goods_num").alias(LABEL))
    )
    return reindex_to_universe(labels, universe, anchor=anchors).na.fill(0, [LABEL])


def estimate_feature_bytes(
    universe: DataFrame, schedule: Schedule, *phases: Phase
) -> int:
    """Estimate the size in bytes of the features for all examples in ``phases``."""
    num_examples = universe.count() * len(schedule.windows(*phases).anchors)
    return 8 * len(features.feature_names(schedule.window_weeks)) * num_examples


def _prepare_example_inputs(
    extracts: Extracts, schedule: Schedule, phases: Sequence[Phase]
) -> tuple[DataFrame, DataFrame, TrailingWindows]:
    """Return the labels, the totals used to build features, and the trailing windows."""
    windows = schedule.windows(*phases)
    totals = features.restricted_sku_totals(
        features.preaggregate_facts(extracts, windows), windows
    )
    return (
        build_labels(extracts.sales, extracts.universe, schedule, *phases),
        totals,
        windows,
    )


@dataclass(frozen=True)
class Examples:
    """One row per listed SKU and phase anchor: ``sku_id, anchor, label_units, features``."""

    rows: DataFrame
    schedule: Schedule

    @classmethod
    def build(cls, extracts: Extracts, schedule: Schedule, *phases: Phase) -> Examples:
        """Build examples in one plan, sharing scans and shuffles across anchors and windows."""
        df = features.with_feature_vector(
            *_prepare_example_inputs(extracts, schedule, phases)
        )
        return cls(df, schedule)

    @property
    def feature_names(self) -> list[str]:
        return features.feature_names(self.schedule.window_weeks)

    def of(self, phase: Phase) -> DataFrame:
        """Return the rows at the anchors of ``phase``, with ``horizon`` as the first column."""
        anchors = self.schedule.anchors(phase)
        horizon = dates.week_number(col("anchor"), anchors.start).alias("horizon")
        return self.rows.filter(col("anchor").isin(anchors.starts)).select(horizon, "*")

    def unpack(self, df: DataFrame) -> DataFrame:
        """Replace the ``features`` array in ``df`` with one named column per feature."""
        feature_exprs = (
            f"get(features, {i}) AS {name}" for i, name in enumerate(self.feature_names)
        )
        return df.selectExpr("* EXCEPT (features)", *feature_exprs)


@contextmanager
def cached_examples(
    extracts: Extracts,
    schedule: Schedule,
    *phases: Phase,
    per_sku: DataFrame | None = None,
) -> Iterator[Examples]:
    """Yield examples as in :meth:`Examples.build`, cached for all fitting and scoring in the block.

    ``per_sku`` is joined before the features are added, to avoid shuffling the feature vectors.
    """
    labels, totals, windows = _prepare_example_inputs(extracts, schedule, phases)
    if per_sku is not None:
        labels = labels.join(per_sku, "sku_id", "left")
    df = features.with_nullable_feature_vector(labels, totals, windows)
    with cached(df, estimate_feature_bytes(extracts.universe, schedule, *phases)) as df:
        yield Examples(
            features.fill_null_feature_vectors(df, schedule.window_weeks), schedule
        )
