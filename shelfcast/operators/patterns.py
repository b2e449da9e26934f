"""Demand patterns of listed SKUs: quantiles, demand classes, spikes and sales gaps.

Window functions are partitioned by SKU or product only after daily or weekly aggregation, so
partition size is bounded by the number of days or weeks.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    element_at,
    lag,
    lit,
    sort_array,
    var_pop,
    when,
)

from shelfcast.functions import dates
from shelfcast.functions.numbers import sum_or_zero
from shelfcast.functions.statistics import zero_padded_std
from shelfcast.operators.catalog import reindex_to_universe, filter_listed_skus
from shelfcast.operators.cleaning import filter_valid_dates
from shelfcast.operators.demand import (
    daily_units,
    build_sku_weekly_series,
    weekly_units,
)
from shelfcast.operators.envelope import TOLERANCE
from shelfcast.periods import Weeks
from shelfcast.sources.workspace import materialize

# ADI and CV² classification thresholds from Syntetos, Boylan and Croston (2005).
INTERVAL_THRESHOLD = Fraction("1.32")
VARIATION_THRESHOLD = Fraction("0.49")


def weekly_quantiles(
    sales: DataFrame, universe: DataFrame, weeks: Weeks, percentiles: Sequence[int]
) -> DataFrame:
    """Compute nearest-rank percentiles and the maximum of weekly units, including zero-sales weeks."""
    if not all(0 < percentile <= 100 for percentile in percentiles):
        raise ValueError(f"percentiles must lie in 1..100, got {percentiles}")
    ranks = {
        f"p{percentile}_units": (percentile * weeks.count + 99) // 100
        for percentile in percentiles
    }
    sorted_series = build_sku_weekly_series(sales, universe, weeks).withColumn(
        "series", sort_array("series")
    )
    return sorted_series.select(
        "sku_id",
        *(element_at("series", rank).alias(name) for name, rank in ranks.items()),
        element_at("series", -1).alias("max_units"),
    )


def _is_ratio_below(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    """Cross-multiply to avoid rounding, as ratios of small counts often equal the threshold exactly."""
    return numerator * threshold.denominator < denominator * threshold.numerator


def classify_demand(sales: DataFrame, universe: DataFrame, weeks: Weeks) -> DataFrame:
    """Classify SKUs as smooth, erratic, intermittent or lumpy by demand interval and size variation."""
    units = col("units").cast("decimal(19,0)")
    demand_stats = (
        weekly_units(sales, weeks)
        .filter(col("units") > 0)
        .groupBy("sku_id")
        .agg(
            count("*").alias("selling_weeks"),
            (weeks.count + 1 - F.min("week")).alias("span"),
            (F.sum(units) * F.sum(units)).alias("squared_sum"),
            F.sum(units * units).alias("sum_of_squares"),
        )
    )
    selling_weeks = col("selling_weeks")
    squared_sum = col("squared_sum")
    variance_numerator = selling_weeks * col("sum_of_squares") - squared_sum
    is_frequent = _is_ratio_below(col("span"), selling_weeks, INTERVAL_THRESHOLD)
    has_low_variation = _is_ratio_below(
        variance_numerator, squared_sum, VARIATION_THRESHOLD
    )
    demand_class = (
        when(selling_weeks.isNull(), "none")
        .when(is_frequent, when(has_low_variation, "smooth").otherwise("erratic"))
        .otherwise(when(has_low_variation, "intermittent").otherwise("lumpy"))
    )
    return reindex_to_universe(demand_stats, universe).select(
        "sku_id",
        coalesce(selling_weeks, lit(0)).alias("selling_weeks"),
        (col("span") / selling_weeks).alias("mean_interval"),
        (variance_numerator.cast("double") / squared_sum.cast("double")).alias(
            "size_variation"
        ),
        demand_class.alias("demand_class"),
    )


def detect_demand_spikes(
    sales: DataFrame,
    universe: DataFrame,
    weeks: Weeks,
    lookback_weeks: int,
    z_threshold: float,
) -> DataFrame:
    """Find weeks with units more than ``z_threshold`` standard deviations above the lookback mean.

    Only a week with sales can be a spike, so missing weeks are never added as zero rows.
    """
    if lookback_weeks < 2:
        raise ValueError(
            f"a deviation needs at least two prior weeks, got {lookback_weeks}"
        )
    lookback_window = (
        Window.partitionBy("sku_id").orderBy("week").rangeBetween(-lookback_weeks, -1)
    )
    observed_stats = (
        agg_func("units").over(lookback_window) for agg_func in (count, avg, var_pop)
    )
    with_baseline = filter_listed_skus(
        weekly_units(sales, weeks), universe
    ).withColumns(
        {
            "prior_mean": F.sum("units").over(lookback_window) / lookback_weeks,
            "prior_std": zero_padded_std(*observed_stats, lookback_weeks),
        }
    )
    excess = col("units") - (col("prior_mean") + col("prior_std") * z_threshold)
    return with_baseline.filter(
        (col("week") > lookback_weeks) & (col("prior_mean") > 0) & (excess > TOLERANCE)
    ).select(
        "sku_id",
        dates.start_of_week_number(col("week"), weeks.start).alias("week_start"),
        "units",
        "prior_mean",
        "prior_std",
    )


def find_sales_gaps(sales: DataFrame, universe: DataFrame, min_days: int) -> DataFrame:
    """Return ``sku_id, gap_start, gap_end, gap_days`` for gaps of at least ``min_days`` between sales."""
    selling_days = filter_listed_skus(
        daily_units(sales).filter(col("units") > 0), universe
    )
    previous_date = lag("data_date").over(
        Window.partitionBy("sku_id").orderBy("data_date")
    )
    return selling_days.select(
        "sku_id",
        date_add(previous_date, 1).alias("gap_start"),
        date_sub("data_date", 1).alias("gap_end"),
        (datediff("data_date", previous_date) - 1).alias("gap_days"),
    ).filter(col("gap_days") >= min_days)


def with_gap_clicks(
    gaps: DataFrame, sku_goods_mapping: DataFrame, traffic: DataFrame
) -> DataFrame:
    """Add ``gap_clicks``, the page clicks on the SKU's product during the gap.

    A range join would pair each of a product's gaps with all its traffic dates. Instead, two
    equi-joins look up the product's running total at the gap boundaries, and these are subtracted.
    """
    columns = gaps.columns
    enriched_gaps = gaps.join(
        sku_goods_mapping.select("sku_id", "goods_id"), "sku_id", "left"
    )
    enriched_gaps = materialize(
        enriched_gaps.withColumn("gap_eve", date_sub("gap_start", 1)), "gaps"
    )
    boundaries = enriched_gaps.selectExpr(
        "goods_id", "explode(array(gap_eve, gap_end)) AS day", "true AS asked"
    )
    clicks = filter_valid_dates(traffic).select(
        "goods_id", col("data_date").alias("day"), "goods_click"
    )
    cumulative_window = (
        Window.partitionBy("goods_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_clicks = (
        clicks.unionByName(boundaries, allowMissingColumns=True)
        .groupBy("goods_id", "day")
        .agg(
            sum_or_zero("goods_click").alias("clicks"), bool_or("asked").alias("asked")
        )
        .withColumn("clicks", F.sum("clicks").over(cumulative_window))
        .filter("asked")
        .drop("asked")
    )
    for boundary in ("gap_eve", "gap_end"):
        join_keys = ["goods_id", boundary]
        enriched_gaps = enriched_gaps.join(
            cumulative_clicks.toDF(*join_keys, f"by_{boundary}"), join_keys, "left"
        )
    gap_clicks = coalesce(col("by_gap_end") - col("by_gap_eve"), lit(0))
    return enriched_gaps.select(*columns, gap_clicks.alias("gap_clicks"))
