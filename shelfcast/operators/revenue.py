"""ABC classification of SKUs by revenue, and price elasticity of demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    log,
    regr_count,
    regr_sxx,
    regr_sxy,
    row_number,
    spark_partition_id,
    when,
)

from shelfcast.functions.numbers import line_revenue
from shelfcast.operators.cleaning import with_parsed_prices
from shelfcast.operators.joins import with_report_totals
from shelfcast.sources.workspace import materialize

# Minimum sum of squared log-price deviations. Below this, the slope would be rounding noise.
_MIN_PRICE_SPREAD = 1e-6


def _priced_sales(sales: DataFrame) -> DataFrame:
    return with_parsed_prices(sales.filter(col("sku_id").isNotNull()), ["goods_price"])


def with_running_total(
    df: DataFrame, value_col: str, *order_by: Column | str
) -> DataFrame:
    """Add ``position``, ``running_total`` and ``grand_total``. ``order_by`` must be a unique sort key.

    An unpartitioned window would run in a single task. Instead, rows are range-partitioned and each
    partition's running total is offset by the totals of the preceding partitions. The partitions are
    materialized first because their boundaries are sampled and must not change between steps.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    partition_totals = partitioned.groupBy("range").agg(
        count("*").alias("size"), F.sum(value_col).alias("amount")
    )
    offset_window = Window.partitionBy("grand_total").orderBy("range")
    offsets = with_report_totals(partition_totals, grand_total=F.sum("amount")).select(
        "range",
        "grand_total",
        (F.sum("size").over(offset_window) - col("size")).alias("rows_before"),
        (F.sum("amount").over(offset_window) - col("amount")).alias("amount_before"),
    )
    partition_window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Safe to broadcast: there is one offset per shuffle partition, regardless of row count.
    return partitioned.join(broadcast(offsets), "range").select(
        *df.columns,
        (col("rows_before") + row_number().over(partition_window)).alias("position"),
        (col("amount_before") + F.sum(value_col).over(partition_window)).alias(
            "running_total"
        ),
        "grand_total",
    )


def abc_classes(sales: DataFrame, a_percent: int, b_percent: int) -> DataFrame:
    """Rank and classify SKUs with positive revenue. An SKU crossing a threshold gets the higher class."""
    sku_revenue = (
        _priced_sales(sales)
        .groupBy("sku_id")
        .agg(F.sum(line_revenue(col("goods_num"), col("goods_price"))).alias("revenue"))
        .filter(col("revenue") > 0)
    )
    running_total = col("running_total")
    grand_total = col("grand_total")
    scaled_prior_revenue = (running_total - col("revenue")) * 100
    return with_running_total(sku_revenue, "revenue", desc("revenue"), "sku_id").select(
        "sku_id",
        "revenue",
        col("position").alias("revenue_rank"),
        (running_total.cast("double") / grand_total.cast("double")).alias(
            "cumulative_share"
        ),
        when(scaled_prior_revenue < grand_total * a_percent, "A")
        .when(scaled_prior_revenue < grand_total * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def price_elasticity(sales: DataFrame, segments: DataFrame) -> DataFrame:
    """Estimate the within-SKU regression slope of log quantity on log price for each category.

    Demeaning by SKU needs no second pass, because the per-SKU co-moments are already centred.
    """
    log_price = log("goods_price")
    log_units = log("goods_num")
    # The log of a non-positive value is null, and the regr_* aggregates skip pairs containing a null.
    per_sku = (
        _priced_sales(sales)
        .groupBy("sku_id")
        .agg(
            regr_count(log_units, log_price).alias("n_rows"),
            regr_sxy(log_units, log_price).alias("xy"),
            regr_sxx(log_units, log_price).alias("xx"),
        )
    )
    slope = when(
        F.sum("xx") >= _MIN_PRICE_SPREAD, F.round(F.sum("xy") / F.sum("xx"), 9)
    )
    return (
        per_sku.filter(col("n_rows") > 0)
        .join(segments, "sku_id", "left")
        .groupBy("category_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_skus"),
            slope.alias("elasticity"),
        )
    )
