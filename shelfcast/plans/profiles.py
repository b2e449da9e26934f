"""Jobs that profile historical demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models import clusters
from shelfcast.operators import patterns, profiles, revenue, sketches, traffic
from shelfcast.operators.catalog import sku_segments
from shelfcast.periods import Months, TrailingWindows, Weeks
from shelfcast.schedule import (
    DEFAULT_SCHEDULE,
    HISTORY_ANCHORS,
    HISTORY_MONTHS,
    HISTORY_WEEKS,
    HISTORY_YEAR,
)
from shelfcast.sources.extracts import read_table, read_tables
from shelfcast.sources.schemas import GOODS, RELATION, SALES, TRAFFIC, UNIVERSE


def monthly_sales_profile(
    spark: SparkSession, input_dir: str, *, months: Months = HISTORY_MONTHS
) -> DataFrame:
    """Compute the monthly mean and variance of quantity per sales row."""
    return profiles.monthly_profile(read_table(spark, input_dir, SALES), months)


def weekly_sales_profile(
    spark: SparkSession, input_dir: str, *, weeks: Weeks = HISTORY_WEEKS
) -> DataFrame:
    """Compute the weekly mean quantity per sales row, and the mean of those weekly means."""
    return profiles.weekly_profile(read_table(spark, input_dir, SALES), weeks)


def sku_mean_std(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of quantity per sales row for each SKU ever sold."""
    return profiles.sku_mean_std(read_table(spark, input_dir, SALES))


def sku_weekly_stats(
    spark: SparkSession, input_dir: str, *, weeks: Weeks = HISTORY_WEEKS
) -> DataFrame:
    """Compute the mean and standard deviation of quantity per sales row, by SKU and week."""
    return profiles.sku_weekly_stats(read_table(spark, input_dir, SALES), weeks)


def sku_share_of_goods(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each SKU's share of its goods' monthly units."""
    return profiles.sku_share_of_goods(read_table(spark, input_dir, SALES))


def demand_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report units, revenue and SKUs sold by season, category and month, with subtotals."""
    return profiles.demand_rollup(*read_tables(spark, input_dir, SALES, GOODS))


def season_index(
    spark: SparkSession, input_dir: str, *, year: Months = HISTORY_YEAR
) -> DataFrame:
    """Compute the seasonal index per season code: a month's daily units relative to the year's."""
    return profiles.season_index(*read_tables(spark, input_dir, SALES, GOODS), year)


def weekly_demand_quantiles(
    spark: SparkSession,
    input_dir: str,
    *,
    weeks: Weeks = HISTORY_WEEKS,
    percents: tuple[int, ...] = (50, 80, 95),
) -> DataFrame:
    """Compute percentiles of each listed SKU's weekly units, for setting stock levels."""
    sales, universe = read_tables(spark, input_dir, SALES, UNIVERSE)
    return patterns.weekly_quantiles(sales, universe, weeks, percents)


def demand_pattern_classes(
    spark: SparkSession, input_dir: str, *, weeks: Weeks = HISTORY_WEEKS
) -> DataFrame:
    """Classify each listed SKU's demand as smooth, erratic, intermittent or lumpy."""
    return patterns.classify_demand(
        *read_tables(spark, input_dir, SALES, UNIVERSE), weeks
    )


def demand_spikes(
    spark: SparkSession,
    input_dir: str,
    *,
    weeks: Weeks = HISTORY_WEEKS,
    prior_weeks: int = 8,
    deviations: float = 2.0,
) -> DataFrame:
    """Detect spikes in each listed SKU's weekly sales relative to the preceding weeks."""
    sales, universe = read_tables(spark, input_dir, SALES, UNIVERSE)
    return patterns.detect_demand_spikes(
        sales, universe, weeks, prior_weeks, deviations
    )


def sales_gaps(spark: SparkSession, input_dir: str, *, min_days: int = 14) -> DataFrame:
    """Find likely stock-outs: long gaps in an SKU's sales, with its goods' clicks in each gap."""
    sales, universe, relation, clicks = read_tables(
        spark, input_dir, SALES, UNIVERSE, RELATION, TRAFFIC
    )
    gaps = patterns.find_sales_gaps(sales, universe, min_days)
    return patterns.with_gap_clicks(gaps, relation, clicks)


def click_lead_correlation(
    spark: SparkSession,
    input_dir: str,
    *,
    weeks: Weeks = HISTORY_WEEKS,
    max_lead_weeks: int = 6,
) -> DataFrame:
    """Compute lagged correlations per goods to measure how many weeks page clicks lead sales."""
    sales, clicks = read_tables(spark, input_dir, SALES, TRAFFIC)
    return traffic.click_lead_correlation(sales, clicks, weeks, max_lead_weeks)


def abc_classes(
    spark: SparkSession, input_dir: str, *, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank SKUs by revenue and assign ABC classes by the cumulative share of higher-ranked SKUs."""
    return revenue.abc_classes(
        read_table(spark, input_dir, SALES), a_percent, b_percent
    )


def price_elasticity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the price elasticity of quantity per sale for each category."""
    sales, relation, goods = read_tables(spark, input_dir, SALES, RELATION, GOODS)
    return revenue.price_elasticity(sales, sku_segments(relation, goods))


def demand_shape_clusters(
    spark: SparkSession,
    input_dir: str,
    *,
    year: Months = HISTORY_YEAR,
    groups: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Cluster goods by their yearly demand curves, as an alternative to the given season codes."""
    return clusters.cluster_demand_shapes(
        read_table(spark, input_dir, SALES), year, groups, seed
    )


def approx_active_skus(
    spark: SparkSession,
    input_dir: str,
    *,
    anchors: Weeks = HISTORY_ANCHORS,
    window_weeks: tuple[int, ...] = DEFAULT_SCHEDULE.window_weeks,
) -> DataFrame:
    """Estimate the number of distinct SKUs and goods sold in each historical trailing window."""
    windows = TrailingWindows.at(anchors.starts, window_weeks)
    return sketches.approx_active_counts(read_table(spark, input_dir, SALES), windows)


def approx_sales_quantiles(
    spark: SparkSession, input_dir: str, *, percents: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate monthly percentiles of sales quantities and prices paid."""
    return sketches.monthly_sales_quantiles(
        read_table(spark, input_dir, SALES), percents
    )


def approx_top_goods(
    spark: SparkSession, input_dir: str, *, least_share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: goods that account for a large share of each month's sales rows."""
    return sketches.frequent_goods(read_table(spark, input_dir, SALES), least_share)
