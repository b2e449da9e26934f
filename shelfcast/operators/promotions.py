"""Promotion date intervals and their effect on sales.

Start and end dates are inclusive. A promotion is never active if its ``goods_id`` or either date
is missing, or if it ends before it starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
)

from shelfcast.functions import dates, ratios
from shelfcast.functions.literals import unpivot_sql_rows
from shelfcast.functions.numbers import zero_if_null, sum_or_zero
from shelfcast.operators.cleaning import (
    filter_valid_dates,
    with_parsed_prices,
    with_promotion_dates,
)
from shelfcast.operators.demand import daily_units
from shelfcast.operators.features import PROMOTION_SUMS, aggregate_promotions
from shelfcast.operators.joins import join_lookup, disable_broadcast
from shelfcast.operators.windows import in_window, window_totals
from shelfcast.periods import Period, TrailingWindows


def _promotion_intervals(promotions: DataFrame) -> DataFrame:
    """Return ``goods_id, first_day, last_day, promote_price`` for promotions active at least one day."""
    intervals = with_promotion_dates(promotions).select(
        "goods_id",
        col("promote_start_time").alias("first_day"),
        col("promote_end_time").alias("last_day"),
        "promote_price",
    )
    return intervals.filter(
        col("goods_id").isNotNull() & (col("first_day") <= col("last_day"))
    )


def window_means(promotions: DataFrame, windows: TrailingWindows) -> DataFrame:
    """Compute the count, mean prices and discount of promotions fully within each window, per product."""
    aggregates = aggregate_promotions(promotions, windows)
    totals = window_totals(
        aggregates, ["goods_id"], PROMOTION_SUMS, windows, "first_day", "last_day"
    )
    unpivot_expr = unpivot_sql_rows(
        {"window_weeks": weeks}
        | {name: in_window(name, weeks) for name in PROMOTION_SUMS}
        for weeks in windows.lengths
    )
    offer_price = ratios.mean_price("offer_cents", "n_offer")
    regular_price = ratios.mean_price("usual_cents", "n_usual")
    means = {
        "promote_price_mean": offer_price,
        "shop_price_mean": regular_price,
        "promote_discount_mean": ratios.discount_ratio(offer_price, regular_price),
    }
    unpivoted = totals.select("anchor", "goods_id", unpivot_expr).filter(
        col("n_promotions") > 0
    )
    return unpivoted.selectExpr(
        "anchor",
        "window_weeks",
        "goods_id",
        "n_promotions",
        *ratios.zero_filled_exprs(means),
    )


def merge_promotion_periods(promotions: DataFrame) -> DataFrame:
    """Merge each product's overlapping or adjacent promotions, with their count and lowest price.

    Promotions with the same start date are aggregated first, so the window functions process at most
    one row per product and date, regardless of how many promotions a product has.
    """
    by_start_date = (
        _promotion_intervals(promotions)
        .groupBy("goods_id", "first_day")
        .agg(
            F.max("last_day").alias("last_day"),
            count("*").alias("n_promotions"),
            F.min("promote_price").alias("lowest_price"),
        )
    )
    goods_window = Window.partitionBy("goods_id").orderBy("first_day")
    previous_max_end = F.max("last_day").over(
        goods_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        by_start_date.withColumn(
            "follows_pause", datediff("first_day", previous_max_end) > 1
        )
        .withColumn("period", count_if("follows_pause").over(goods_window))
        .groupBy("goods_id", "period")
        .agg(
            F.min("first_day").alias("period_start"),
            F.max("last_day").alias("period_end"),
            F.sum("n_promotions").alias("n_promotions"),
            F.min("lowest_price").alias("lowest_price"),
        )
        .drop("period")
    )


def _daily_offers(promotions: DataFrame, date_ranges: Column) -> DataFrame:
    """Return ``goods_id, data_date, active_promotions, best_offer`` per promotion day in ``date_ranges``.

    Exploding promotions into days turns a range join into an equi-join. Clipping them to
    ``date_ranges``, an array of disjoint ``first, last`` structs, prevents open-ended promotions
    from generating decades of rows.
    """
    distinct_intervals = (
        _promotion_intervals(promotions)
        .groupBy("goods_id", "first_day", "last_day")
        .agg(count("*").alias("copies"), F.min("promote_price").alias("price"))
    )
    overlap_start = greatest("first_day", "first")
    overlap_end = least("last_day", "last")
    return (
        distinct_intervals.select("*", inline(date_ranges))
        .filter(overlap_start <= overlap_end)
        .withColumn(
            "day", explode(sequence(unix_date(overlap_start), unix_date(overlap_end)))
        )
        .groupBy("goods_id", date_from_unix_date("day").alias("data_date"))
        .agg(
            F.sum("copies").alias("active_promotions"),
            F.min("price").alias("best_offer"),
        )
    )


def _sales_date_ranges(sales: DataFrame) -> Column:
    """Collect each month's first and last sales dates into an array, bounded by the month count."""
    monthly_ranges = (
        filter_valid_dates(sales)
        .groupBy(dates.month_start(col("data_date")))
        .agg(F.min("data_date").alias("first"), F.max("data_date").alias("last"))
    )
    return monthly_ranges.agg(collect_list(struct("first", "last"))).scalar()


def with_offers(sales: DataFrame, promotions: DataFrame) -> DataFrame:
    """Enrich each sale that has a valid date with its active promotion count and lowest offer price."""
    columns = ["data_date", "goods_id", "sku_id", "goods_num", "goods_price"]
    valid_sales = with_parsed_prices(
        filter_valid_dates(sales).select(columns), ["goods_price"]
    )
    offers = disable_broadcast(_daily_offers(promotions, _sales_date_ranges(sales)))
    return join_lookup(valid_sales, offers, ["goods_id", "data_date"]).select(
        *columns,
        zero_if_null("active_promotions").alias("active_promotions"),
        "best_offer",
        (col("goods_price") > col("best_offer")).alias("paid_above_offer"),
    )


def compute_uplift(
    sales: DataFrame, promotions: DataFrame, period: Period
) -> DataFrame:
    """Compute each product's ratio of promoted to non-promoted daily units, from first to last sale."""
    period_range = struct(
        lit(period.start).alias("first"), lit(period.last).alias("last")
    )
    daily_activity = daily_units(sales, period, key="goods_id").join(
        _daily_offers(promotions, array(period_range)),
        ["goods_id", "data_date"],
        "full",
    )
    sales_date = when(col("units").isNotNull(), col("data_date"))
    is_promoted = col("active_promotions").isNotNull()
    goods_window = Window.partitionBy("goods_id")
    date_bounds = {
        "first": F.min(sales_date).over(goods_window),
        "last": F.max(sales_date).over(goods_window),
    }
    totals = (
        daily_activity.withColumns(date_bounds)
        .filter(col("data_date").between(col("first"), col("last")))
        .groupBy("goods_id")
        .agg(
            count_if(is_promoted).alias("promo_days"),
            (F.max(datediff("last", "first")) + 1 - count_if(is_promoted)).alias(
                "plain_days"
            ),
            sum_or_zero(when(is_promoted, col("units"))).alias("promo_units"),
            sum_or_zero(when(~is_promoted, col("units"))).alias("plain_units"),
        )
    )
    daily_rates = (
        try_divide(f"{prefix}_units", f"{prefix}_days") for prefix in ("promo", "plain")
    )
    return totals.withColumn("uplift", try_divide(*daily_rates))
