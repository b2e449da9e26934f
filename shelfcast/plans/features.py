"""Jobs that build features and labels and run diagnostics on them."""

from __future__ import annotations

from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit, posexplode

from shelfcast.models import diagnostics
from shelfcast.operators import features, promotions, traffic
from shelfcast.operators.catalog import reindex_to_universe
from shelfcast.operators.demand import build_sku_weekly_series
from shelfcast.operators.examples import Examples, cached_examples
from shelfcast.periods import TrailingWindows, Weeks
from shelfcast.schedule import (
    DEFAULT_SCHEDULE,
    HISTORY_ANCHORS,
    HISTORY_WEEKS,
    WEEK_ORIGIN,
    Phase,
    Schedule,
)
from shelfcast.sources.extracts import Extracts, read_table, read_tables
from shelfcast.sources.reports import report_rows
from shelfcast.sources.schemas import PROMOTIONS, SALES, TRAFFIC, UNIVERSE
from shelfcast.sources.stored_table import StoredTable
from shelfcast.sources.workspace import materialize, output_folder


def sku_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    anchor: date = DEFAULT_SCHEDULE.train_from,
    weeks: int = 5,
    strict: bool = False,
) -> DataFrame:
    """Build the 26 features of every listed SKU over the ``weeks`` before ``anchor``.

    Goods with an unknown season code get no season flag and are reported in ``unknown_seasons``.
    If ``strict`` is set, they fail the job.
    """
    report_path = output_folder(spark, output_dir, "sku_features") / "unknown_seasons"
    extracts = Extracts.read(spark, input_dir, with_relation=False, strict=strict)
    unknown_seasons = features.find_unknown_seasons(extracts.goods)
    report_rows(
        unknown_seasons, report_path, "goods have an unknown season code", strict=strict
    )
    totals = features.listed_sku_totals(extracts, TrailingWindows.at([anchor], [weeks]))
    return reindex_to_universe(totals, extracts.universe).selectExpr(
        "sku_id", *features.single_window_select_exprs(weeks)
    )


def multi_window_features(
    spark: SparkSession, input_dir: str, *, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Build every listed SKU's features for all window lengths at all anchors of the schedule."""
    extracts = Extracts.read(spark, input_dir, with_relation=False)
    return features.wide_features(extracts, schedule.windows(*Phase))


def training_set(
    spark: SparkSession, input_dir: str, *, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Build the labels and normalised features used to train each horizon's model.

    The extracts are first filtered to the listed SKUs and their goods.
    """
    examples = Examples.build(Extracts.read(spark, input_dir), schedule, Phase.TRAIN)
    return examples.unpack(examples.of(Phase.TRAIN))


def feature_backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    anchors: Weeks = HISTORY_ANCHORS,
    weeks: int = 5,
    anchors_per_commit: int = 32,
    rebuild: bool = False,
) -> DataFrame:
    """Backfill the stored table ``features_<weeks>_weeks`` for listed SKUs with sales.

    Existing anchor partitions are skipped, so an interrupted backfill resumes from its last commit.
    With ``rebuild``, the given anchors are overwritten and all other partitions are preserved.
    """
    output = output_folder(spark, output_dir, "feature_backfill")
    table = StoredTable(output / f"features_{weeks}_weeks", col("anchor"), gather=False)
    completed_partitions = set() if rebuild else table.partitions()
    pending_anchors = [
        anchor for anchor in anchors.starts if str(anchor) not in completed_partitions
    ]
    extracts = Extracts.read(spark, input_dir, with_relation=False)
    for batch in batched(pending_anchors, anchors_per_commit):
        totals = features.listed_sku_totals(
            extracts, TrailingWindows.at(batch, [weeks])
        )
        features_df = totals.selectExpr(
            "anchor", "sku_id", *features.single_window_select_exprs(weeks)
        )
        table.replace(features_df, [str(anchor) for anchor in batch])
    return table.read([str(anchor) for anchor in anchors.starts])


def weekly_labels(
    spark: SparkSession, input_dir: str, *, weeks: Weeks = HISTORY_WEEKS
) -> DataFrame:
    """Return units sold per listed SKU and week, zero-filling weeks without sales."""
    series = build_sku_weekly_series(
        *read_tables(spark, input_dir, SALES, UNIVERSE), weeks
    )
    exploded = series.select(
        "sku_id", posexplode("series").alias("weeks_before", "goods_num")
    )
    week_end = date_add(lit(weeks.start), (col("weeks_before") + 1) * 7)
    return exploded.select("sku_id", week_end.alias("week_end"), "goods_num")


def goods_traffic_features(
    spark: SparkSession, input_dir: str, *, week_origin: date = WEEK_ORIGIN
) -> DataFrame:
    """Compute weekly traffic totals, click shares and clicks per buyer by goods, even if unsold."""
    weekly_totals = traffic.weekly_traffic(
        read_table(spark, input_dir, TRAFFIC), week_origin
    )
    return traffic.with_click_ratios(weekly_totals)


def goods_promotion_features(
    spark: SparkSession, input_dir: str, *, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Compute the mean promotional price and discount per goods in each window of the schedule."""
    promotions_df = read_table(spark, input_dir, PROMOTIONS)
    return promotions.window_means(promotions_df, schedule.windows(*Phase))


def feature_coverage(
    spark: SparkSession, input_dir: str, *, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Count SKUs per window with empty features or missing promotion, traffic or season data."""
    extracts = Extracts.read(spark, input_dir, with_relation=False)
    windows = schedule.windows(*Phase)
    totals = features.listed_sku_totals(extracts, windows)
    return diagnostics.compute_feature_coverage(totals, extracts.universe, windows)


def feature_label_correlation(
    spark: SparkSession, input_dir: str, *, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Compute the correlation between each normalised feature and the demand label."""
    examples = Examples.build(Extracts.read(spark, input_dir), schedule, Phase.TRAIN)
    return diagnostics.compute_label_correlations(examples)


def feature_collinearity(
    spark: SparkSession, input_dir: str, *, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Compute pairwise feature correlations to identify redundant features."""
    examples = Examples.build(Extracts.read(spark, input_dir), schedule, Phase.TRAIN)
    return diagnostics.compute_feature_correlations(examples)


def feature_drift(
    spark: SparkSession, input_dir: str, *, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Measure each feature's drift between a model's training and prediction anchors."""
    extracts = Extracts.read(spark, input_dir)
    with cached_examples(extracts, schedule, Phase.TRAIN, Phase.PREDICT) as examples:
        return materialize(diagnostics.compute_feature_drift(examples), "drift")
