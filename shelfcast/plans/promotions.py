"""Jobs that relate promotions to sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import promotions
from shelfcast.periods import Weeks
from shelfcast.schedule import HISTORY_WEEKS
from shelfcast.sources.extracts import read_table, read_tables
from shelfcast.sources.schemas import PROMOTIONS, SALES


def promotion_periods(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge each product's overlapping and adjacent promotions into continuous periods."""
    return promotions.merge_promotion_periods(read_table(spark, input_dir, PROMOTIONS))


def sales_under_promotion(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich each sale with the promotions active on its date and the best promotional price."""
    return promotions.with_offers(*read_tables(spark, input_dir, SALES, PROMOTIONS))


def promotion_uplift(
    spark: SparkSession, input_dir: str, *, weeks: Weeks = HISTORY_WEEKS
) -> DataFrame:
    """Compare each product's daily units sold on promotion and non-promotion days."""
    return promotions.compute_uplift(
        *read_tables(spark, input_dir, SALES, PROMOTIONS), weeks.period
    )
