"""Forecasts for *cold-start* SKUs: listed SKUs with no sales rows in the longest feature window.

Their features are all zero, so the linear models give them identical forecasts. However, expected
demand differs widely between variants of goods with sales and clicks, unlaunched goods and dormant
goods. Each forecast is the mean subsequent sales of cold-start SKUs in the same peer group at the
training anchors, with small groups shrunk towards their parent group.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    floor,
    isnotnull,
    lit,
    log,
    log2,
    struct,
    try_divide,
    when,
)

from shelfcast.functions import dates
from shelfcast.functions.literals import expand_rows
from shelfcast.functions.numbers import not_negative, zero_if_null, sum_or_zero
from shelfcast.operators.catalog import add_listed_skus, sku_segments
from shelfcast.operators.cleaning import filter_valid_dates, parse_promotion_dates
from shelfcast.operators.demand import with_anchor_period_units
from shelfcast.operators.features import traffic_sums
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.windows import in_window, window_totals
from shelfcast.periods import Period, TrailingWindows
from shelfcast.schedule import Phase, Schedule
from shelfcast.sources.extracts import Extracts
from shelfcast.sources.workspace import materialize

_FAMILY_KEY = ["goods_id", "anchor"]

# Grouping keys for SKUs with similar expected demand, from coarsest to finest.
_PEER_GROUPS = (
    ("situation",),
    ("situation", "click_band"),
    ("situation", "click_band", "sibling_band"),
    ("situation", "click_band", "sibling_band", "on_offer"),
    (
        "situation",
        "click_band",
        "sibling_band",
        "on_offer",
        "goods_season",
        "category_id",
    ),
)


def _aggregate_family_stats(
    sku_sales: DataFrame, traffic: DataFrame, windows: TrailingWindows
) -> DataFrame:
    """Compute selling and ever-sold SKU counts, mean units and mean clicks per anchor and goods."""
    last_week = TrailingWindows.at(windows.anchors, [1])
    traffic_totals = traffic_sums(traffic, last_week)
    clicks = window_totals(traffic_totals, ["goods_id"], ["goods_click"], last_week)
    sibling_weeks = (count("*") - 1) * max(windows.lengths)
    family_stats = sku_sales.groupBy(_FAMILY_KEY).agg(
        count("*").alias("size"),
        count("recent").alias("selling"),
        count_if("ever_sold").alias("launched"),
        try_divide(sum_or_zero("recent"), sibling_weeks).alias("sibling_units"),
    )
    clicks_per_sku = col(in_window("goods_click", 1)) / col("size")
    return family_stats.join(clicks, _FAMILY_KEY, "left").withColumn(
        "clicks", clicks_per_sku
    )


def _count_active_promotions(
    promotions: DataFrame, windows: TrailingWindows
) -> DataFrame:
    """Count promotions with ``start < anchor <= end`` as ``offers``, per anchor and goods."""
    start, end = parse_promotion_dates(promotions)
    periods = promotions.select("goods_id", start.alias("start"), end.alias("end"))
    active = expand_rows(periods, anchor=windows.anchors).filter(
        "start < anchor AND anchor <= end"
    )
    return active.groupBy(_FAMILY_KEY).agg(count("*").alias("offers"))


def build_cold_start_examples(
    extracts: Extracts, schedule: Schedule, *phases: Phase
) -> DataFrame:
    """Return the peer group columns and ``actual`` units for each anchor and cold-start SKU."""
    windows = schedule.windows(*phases)
    window_weeks = max(windows.lengths)

    def get_periods(anchor: date) -> dict[str, Period]:
        return {
            "recent": Period.before(anchor, window_weeks),
            "actual": schedule.label_week(anchor),
        }

    skus = add_listed_skus(
        sku_segments(extracts.relation, extracts.goods), extracts.universe
    )
    first_sale = F.min("data_date").alias("first_sale")
    first_sales = filter_valid_dates(extracts.sales).groupBy("sku_id").agg(first_sale)
    skus = skus.join(first_sales, "sku_id", "left")
    ever_sold = coalesce(col("first_sale") < col("anchor"), lit(False))
    sku_sales = with_anchor_period_units(
        skus, extracts.sales, windows.anchors, get_periods
    )
    sku_sales = sku_sales.withColumn("ever_sold", ever_sold)
    family_stats = _aggregate_family_stats(sku_sales, extracts.traffic, windows).join(
        _count_active_promotions(extracts.promotions, windows), _FAMILY_KEY, "left"
    )
    lifecycle_stage = (
        when((col("selling") > 0) & ~col("ever_sold"), "new_variant")
        .when(col("selling") > 0, "paused_variant")
        .when((col("launched") > 0) | col("ever_sold"), "dormant_goods")
        .otherwise("new_goods")
    )
    sibling_units, clicks = (
        not_negative(zero_if_null(name)) for name in ("sibling_units", "clicks")
    )
    cold_start_skus = sku_sales.filter(col("listed") & col("recent").isNull())
    return join_lookup(cold_start_skus, family_stats, _FAMILY_KEY).select(
        "anchor",
        "sku_id",
        "goods_season",
        "category_id",
        lifecycle_stage.alias("situation"),
        isnotnull("offers").alias("on_offer"),
        sibling_units.alias("sibling_weekly_units"),
        clicks.alias("weekly_clicks_per_sku"),
        floor(log2(1 + sibling_units * window_weeks)).alias("sibling_band"),
        ceil(log(4.0, 1 + clicks)).alias("click_band"),
        zero_if_null("actual").alias("actual"),
    )


def forecast(
    extracts: Extracts, schedule: Schedule, phase: Phase, prior_skus: int
) -> DataFrame:
    """Return forecasts and actual sales for cold-start SKUs at the anchors of ``phase``.

    ``prior_skus`` is the row count at which a group's mean and its parent's get equal weight.
    """
    examples = materialize(
        build_cold_start_examples(extracts, schedule, Phase.TRAIN, phase), "cold"
    )
    train_df, forecast_df = (
        examples.filter(col("anchor").isin(schedule.anchors(split).starts))
        for split in (Phase.TRAIN, phase)
    )
    units_sold = not_negative(col("actual"))
    forecast_df = forecast_df.withColumn(
        "forecast", zero_if_null(train_df.select(avg(units_sold)).scalar())
    )
    for group_cols in _PEER_GROUPS:
        group_key = struct(*group_cols)
        peer_stats = train_df.groupBy(group_key.alias("group")).agg(
            F.sum(units_sold), count("*")
        )
        smoothed_mean = (zero_if_null("sold") + col("forecast") * prior_skus) / (
            zero_if_null("n") + prior_skus
        )
        forecast_df = join_lookup(
            forecast_df.withColumn("group", group_key),
            peer_stats.toDF("group", "sold", "n"),
            "group",
        )
        forecast_df = forecast_df.withColumn("forecast", smoothed_mean).drop(
            "group", "sold", "n"
        )
    return forecast_df.select(
        "sku_id",
        dates.week_number(col("anchor"), schedule.anchors(phase).start).alias(
            "horizon"
        ),
        date_add("anchor", schedule.lead_days - 7).alias("week_start"),
        "situation",
        "on_offer",
        "sibling_weekly_units",
        "weekly_clicks_per_sku",
        "forecast",
        "actual",
    )
