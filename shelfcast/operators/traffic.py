"""Click and buyer metrics per goods. Buyer counts are summed across days, not deduplicated."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, expr, get

from shelfcast.functions import dates, ratios
from shelfcast.functions.literals import explode_literals
from shelfcast.functions.numbers import zero_if_null, divide_or_zero, sum_columns
from shelfcast.functions.statistics import correlation
from shelfcast.operators.cleaning import filter_valid_dates
from shelfcast.operators.demand import build_weekly_series
from shelfcast.operators.joins import disable_broadcast
from shelfcast.periods import Weeks
from shelfcast.sources.schemas import CLICK_COLUMNS, TRAFFIC_COUNTS


def _filter_valid_facts(facts: DataFrame) -> DataFrame:
    return filter_valid_dates(facts).filter(col("goods_id").isNotNull())


def weekly_traffic(traffic: DataFrame, week_origin: date) -> DataFrame:
    """Sum the four traffic counts per goods and ``week_start``."""
    week_start = dates.week_start(col("data_date"), week_origin).alias("week_start")
    return (
        _filter_valid_facts(traffic)
        .groupBy("goods_id", week_start)
        .agg(*sum_columns(TRAFFIC_COUNTS))
    )


def with_click_ratios(totals: DataFrame) -> DataFrame:
    """Add total clicks and each click type's share and per-buyer rate. Division by zero gives 0."""
    formulas = ratios.click_total_and_shares(*CLICK_COLUMNS) | ratios.clicks_per_buyer(
        *TRAFFIC_COUNTS
    )
    return totals.selectExpr("*", *ratios.zero_filled_exprs(formulas))


def trailing_traffic(
    traffic: DataFrame, week_origin: date, window_weeks: int
) -> DataFrame:
    """Sum counts and ``total_click`` per goods over the window before each weekly ``anchor``.

    Rows are pre-aggregated by week before being exploded into the windows that contain them.
    """
    totals = (
        weekly_traffic(traffic, week_origin)
        .repartition("goods_id")
        .withColumn("weeks_later", explode_literals(range(1, window_weeks + 1)))
        .groupBy(
            "goods_id", date_add("week_start", col("weeks_later") * 7).alias("anchor")
        )
        .agg(*sum_columns(TRAFFIC_COUNTS))
    )
    return totals.withColumn("total_click", expr(" + ".join(CLICK_COLUMNS)))


def union_sales_and_traffic(sales: DataFrame, traffic: DataFrame) -> DataFrame:
    """Union batch or streaming sales and traffic into ``goods_id, data_date, units, buyers``.

    In each row, only the other source's measure is null. Using a union instead of a join needs just
    one shuffle to aggregate and tolerates any lag between the two streams.
    """
    keys = ["goods_id", "data_date"]
    units = _filter_valid_facts(sales).select(
        *keys, zero_if_null("goods_num").alias("units")
    )
    buyers = _filter_valid_facts(traffic).select(
        *keys, zero_if_null("sales_uv").alias("buyers")
    )
    return units.unionByName(buyers, allowMissingColumns=True)


def units_per_buyer(df: DataFrame) -> DataFrame:
    """Sum ``units`` and ``buyers`` per goods and ``week_start``, and add their ratio."""
    totals = df.groupBy("goods_id", "week_start").agg(*sum_columns(["units", "buyers"]))
    return totals.withColumn("units_per_buyer", divide_or_zero("units", "buyers"))


def click_lead_correlation(
    sales: DataFrame, traffic: DataFrame, weeks: Weeks, max_lead_weeks: int
) -> DataFrame:
    """Correlate weekly page clicks with units sold ``lead_weeks`` later, per goods and lead."""
    if not 0 <= max_lead_weeks < weeks.count:
        raise ValueError(f"{weeks.count} weeks do not allow a lead of {max_lead_weeks}")
    clicks = build_weekly_series(traffic, weeks, "goods_id", "goods_click").toDF(
        "goods_id", "clicks"
    )
    units = build_weekly_series(sales, weeks, "goods_id", "goods_num").toDF(
        "goods_id", "units"
    )
    lead = col("lead_weeks")
    pairs = (
        clicks.join(disable_broadcast(units), "goods_id")
        .withColumn("lead_weeks", explode_literals(range(max_lead_weeks + 1)))
        .withColumn("week", explode_literals(range(weeks.count)))
        .filter(col("week") + lead < weeks.count)
        .withColumns(
            {"x": get("clicks", "week"), "y": get("units", col("week") + lead)}
        )
    )
    return pairs.groupBy("goods_id", "lead_weeks").agg(
        F.round(correlation("x", "y"), 9).alias("correlation")
    )
