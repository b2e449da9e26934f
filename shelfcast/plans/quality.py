"""Data quality jobs that validate the extracts before forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import quality
from shelfcast.schedule import DEFAULT_SCHEDULE, Schedule
from shelfcast.sources.extracts import read_tables
from shelfcast.sources.schemas import (
    GOODS,
    PROMOTIONS,
    RELATION,
    SALES,
    TRAFFIC,
    UNIVERSE,
)


def input_quality_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count rows with missing IDs, invalid dates, invalid numbers or exact duplicates."""
    return quality.failed_checks(
        *read_tables(spark, input_dir, SALES, TRAFFIC, PROMOTIONS, GOODS)
    )


def catalog_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """List SKUs that violate the features' assumption of exactly one known product per SKU."""
    tables = read_tables(spark, input_dir, SALES, RELATION, GOODS, UNIVERSE)
    return quality.catalog_conflicts(*tables)


def schedule_coverage(
    spark: SparkSession, input_dir: str, *, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Report data coverage for every feature window and label week in the schedule."""
    return quality.schedule_coverage(
        *read_tables(spark, input_dir, SALES, TRAFFIC), schedule
    )


def sales_traffic_mismatches(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the products and dates where units sold and buyer counts are inconsistent."""
    return quality.sales_traffic_mismatches(
        *read_tables(spark, input_dir, SALES, TRAFFIC)
    )
