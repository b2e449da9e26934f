"""Retail demand analytics and weekly SKU forecasts on Apache Spark."""

__version__ = "0.1.0"
