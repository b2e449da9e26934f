"""Descriptive statistics of sales by period, SKU and segment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    dayofmonth,
    grouping_id,
    last_day,
    try_divide,
    var_pop,
)

from shelfcast.functions import dates
from shelfcast.functions.literals import create_grid_df
from shelfcast.functions.numbers import (
    MONEY_TOTAL,
    line_revenue,
    zero_if_null,
    divide_or_zero,
    sum_or_zero,
)
from shelfcast.functions.statistics import sample_std
from shelfcast.operators.cleaning import filter_valid_dates, with_parsed_prices
from shelfcast.operators.features import SEASONS
from shelfcast.operators.joins import join_lookup, with_report_totals
from shelfcast.periods import Months, Weeks


def _month() -> Column:
    return dates.month_start(col("data_date")).alias("month_start")


def monthly_profile(sales: DataFrame, months: Months) -> DataFrame:
    """Mean and population variance of the quantity on a sales row; null for an empty month."""
    found = (
        filter_valid_dates(sales, months.period)
        .groupBy(_month())
        .agg(
            count("goods_num").alias("n_rows"),
            avg("goods_num").alias("mean_units"),
            var_pop("goods_num").alias("var_units"),
        )
    )
    calendar = create_grid_df(sales.sparkSession, month_start=months.starts)
    return calendar.join(found, "month_start", "left").na.fill(0, ["n_rows"])


def weekly_means(sales: DataFrame, weeks: Weeks) -> DataFrame:
    """The mean quantity on a sales row in each week; null for an empty week."""
    found = (
        filter_valid_dates(sales, weeks.period)
        .groupBy(dates.week_start(col("data_date"), weeks.start).alias("week_start"))
        .agg(count("goods_num").alias("n_rows"), avg("goods_num").alias("mean_units"))
    )
    calendar = create_grid_df(sales.sparkSession, week_start=weeks.starts)
    return calendar.join(found, "week_start", "left").na.fill(0, ["n_rows"])


def weekly_profile(sales: DataFrame, weeks: Weeks) -> DataFrame:
    """:func:`weekly_means` with their own unweighted mean, which skips empty weeks."""
    return with_report_totals(
        weekly_means(sales, weeks),
        weeks_used=count("mean_units"),
        mean_of_weekly_means=avg("mean_units"),
    )


def sku_mean_std(sales: DataFrame) -> DataFrame:
    """Mean and sample deviation of the quantity on each SKU's sales rows, whatever their dates."""
    return (
        sales.filter(col("sku_id").isNotNull())
        .groupBy("sku_id")
        .agg(
            count("goods_num").alias("n_rows"),
            zero_if_null(avg("goods_num")).alias("sku_mean"),
            sample_std("goods_num").alias("sku_std"),
        )
    )


def sku_weekly_stats(sales: DataFrame, weeks: Weeks) -> DataFrame:
    """Mean and sample deviation of the quantity on a sales row, per SKU and week that has one."""
    return (
        filter_valid_dates(sales, weeks.period)
        .filter(col("sku_id").isNotNull() & col("goods_num").isNotNull())
        .groupBy(
            "sku_id",
            dates.week_start(col("data_date"), weeks.start).alias("week_start"),
        )
        .agg(
            count("*").alias("n_rows"),
            avg("goods_num").alias("mean_units"),
            sample_std("goods_num").alias("std_units"),
        )
    )


def sku_units_by_goods(sales: DataFrame, *within: Column) -> DataFrame:
    """``sku_num``, the units per ``within``, goods and SKU. An SKU may sell under several goods."""
    rows = sales.filter(col("goods_id").isNotNull() & col("sku_id").isNotNull())
    return rows.groupBy(*within, "goods_id", "sku_id").agg(
        sum_or_zero("goods_num").alias("sku_num")
    )


def with_goods_total(sku_units: DataFrame, *within: str) -> DataFrame:
    """Adds ``goods_num``, the sum of ``sku_num`` per goods and ``within`` columns.

    A window would bring all SKUs of a hot goods into one task; aggregating and joining does not.
    """
    keys = [*within, "goods_id"]
    totals = sku_units.groupBy(keys).agg(sum_or_zero("sku_num").alias("goods_num"))
    # An inner join infers the same filters for both sides, which can then share one scan.
    return join_lookup(sku_units, totals, keys, "inner")


def sku_share_of_goods(sales: DataFrame) -> DataFrame:
    """Each SKU's part of its goods' units, month by month."""
    totals = with_goods_total(
        sku_units_by_goods(filter_valid_dates(sales), _month()), "month_start"
    )
    return totals.withColumn(
        "sku_sale_percent_in_goods", divide_or_zero("sku_num", "goods_num")
    )


def demand_rollup(sales: DataFrame, goods: DataFrame) -> DataFrame:
    """Rows, distinct SKUs, units and revenue by season, category and month, with subtotals.

    ``depth`` says how many of the three columns a row is grouped by.
    """
    levels = ["goods_season", "category_id", "month_start"]
    per_sku = (
        with_parsed_prices(filter_valid_dates(sales), ["goods_price"])
        .groupBy("goods_id", "sku_id", _month())
        .agg(
            count("*").alias("row_count"),
            F.sum("goods_num").alias("units"),
            F.sum(line_revenue(col("goods_num"), col("goods_price"))).alias("revenue"),
        )
    )
    return (
        per_sku.join(goods.select("goods_id", *levels[:2]), "goods_id", "left")
        .rollup(*levels)
        .agg(
            (len(levels) - bit_count(grouping_id())).alias("depth"),
            F.sum("row_count").alias("row_count"),
            count_distinct("sku_id").alias("sku_count"),
            sum_or_zero("units").alias("units"),
            sum_or_zero("revenue").cast(MONEY_TOTAL).alias("revenue"),
        )
        .select("depth", *levels, "row_count", "sku_count", "units", "revenue")
    )


def monthly_goods_units(sales: DataFrame, months: Months) -> DataFrame:
    """``goods_id, month_start, units`` for the months in which a goods has sales rows."""
    rows = filter_valid_dates(sales, months.period).filter(col("goods_id").isNotNull())
    return rows.groupBy("goods_id", _month()).agg(
        sum_or_zero("goods_num").alias("units")
    )


def season_index(sales: DataFrame, goods: DataFrame, year: Months) -> DataFrame:
    """Each season code's daily units in a month, relative to its daily units over the ``year``."""
    keys = ["goods_season", "month_start"]
    found = (
        monthly_goods_units(sales, year)
        .join(goods.select("goods_id", "goods_season"), "goods_id")
        .groupBy(keys)
        .agg(F.sum("units").alias("units"))
    )
    calendar = create_grid_df(
        sales.sparkSession, goods_season=SEASONS, month_start=year.starts
    )
    in_month = col("units") / dayofmonth(last_day("month_start"))
    in_year = F.sum("units").over(Window.partitionBy("goods_season")) / year.period.days
    curves = calendar.join(found, keys, "left").na.fill(0, ["units"])
    return curves.withColumn("demand_index", try_divide(in_month, in_year))
