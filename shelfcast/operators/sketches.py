"""Approximate aggregations using mergeable sketches, which shuffle kilobytes per group instead of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    posexplode,
)

from shelfcast.functions import dates
from shelfcast.functions.literals import literal_array, explode_literals, create_grid_df
from shelfcast.operators.cleaning import filter_valid_dates, with_parsed_prices
from shelfcast.operators.windows import date_bucket_start
from shelfcast.periods import TrailingWindows

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION = 14

# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 1000

# Tracking this many items per frequent-item candidate keeps count errors well below the threshold.
_TRACKED_PER_FREQUENT_ITEM = 50


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: Column, percentiles: Sequence[int]
) -> DataFrame:
    """Return ``keys, percent_point, n_values, estimate``. Each estimate is a non-null input value."""
    probabilities = [percentile / 100 for percentile in percentiles]
    groups = df.groupBy(*keys).agg(
        count(value_col).alias("n_values"),
        percentile_approx(value_col, probabilities, _QUANTILE_ACCURACY).alias(
            "estimates"
        ),
    )
    exploded = groups.select(
        *keys, "n_values", posexplode("estimates").alias("index", "estimate")
    )
    percent_point = get(literal_array(percentiles), "index").alias("percent_point")
    return exploded.select(*keys, percent_point, "n_values", "estimate")


def monthly_sales_quantiles(sales: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute monthly :func:`approx_quantiles` of quantities and paid prices."""
    measures = [col(name).cast("double") for name in ("goods_num", "goods_price")]
    unpivoted = (
        with_parsed_prices(filter_valid_dates(sales), ["goods_price"])
        .select(dates.month_start(col("data_date")).alias("month_start"), *measures)
        .unpivot("month_start", None, "measure_name", "value")
    )
    return approx_quantiles(
        unpivoted, ["month_start", "measure_name"], col("value"), percentiles
    )


def approx_active_counts(sales: DataFrame, windows: TrailingWindows) -> DataFrame:
    """Compute the exact sales row count and approximate distinct SKU and product counts per window.

    Sketches are built once per date bucket, then merged for each window.
    """
    id_columns = {"sku_estimate": "sku_id", "goods_estimate": "goods_id"}
    bucket_sketches = (
        filter_valid_dates(sales, windows.period)
        .groupBy(date_bucket_start("data_date", windows.periods).alias("day"))
        .agg(
            count("*").alias("row_count"),
            *(
                hll_sketch_agg(column, _HLL_PRECISION).alias(name)
                for name, column in id_columns.items()
            ),
        )
    )
    window_counts = (
        bucket_sketches.withColumn("anchor", explode_literals(windows.anchors))
        .withColumn("window_weeks", explode_literals(windows.lengths))
        .filter(datediff("anchor", "day").between(1, col("window_weeks") * 7))
        .groupBy("anchor", "window_weeks")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in id_columns
            ),
        )
    )
    window_grid = create_grid_df(
        sales.sparkSession, anchor=windows.anchors, window_weeks=windows.lengths
    )
    return window_grid.join(window_counts, window_grid.columns, "left").na.fill(0)


def frequent_goods(sales: DataFrame, min_share: float) -> DataFrame:
    """Find all products that account for at least ``min_share`` of a month's sales rows.

    To avoid false negatives, the result may include products with as little as half that share.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"a share must lie in (0, 1], got {min_share}")
    cutoff = 0.75 * min_share
    top_k = int(2 / min_share)
    max_items_tracked = top_k * _TRACKED_PER_FREQUENT_ITEM
    monthly_top_goods = (
        filter_valid_dates(sales)
        .filter(col("goods_id").isNotNull())
        .groupBy(dates.month_start(col("data_date")).alias("month_start"))
        .agg(
            count("*").alias("month_rows"),
            expr(f"approx_top_k(goods_id, {top_k}, {max_items_tracked})").alias("top"),
        )
    )
    return (
        monthly_top_goods.select("*", inline("top").alias("goods_id", "estimated_rows"))
        .filter(col("estimated_rows") >= col("month_rows") * cutoff)
        .select("month_start", "goods_id", "month_rows", "estimated_rows")
    )
