"""Incrementally update a stored forecast from sales and traffic, rescoring only affected SKUs."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcast.cluster import run_concurrently
from shelfcast.functions.literals import expand_rows
from shelfcast.models import linear
from shelfcast.operators import features
from shelfcast.operators.catalog import (
    reindex_to_universe,
    filter_listed_skus,
    filter_by_goods,
    restrict_to_universe,
)
from shelfcast.operators.examples import Examples
from shelfcast.periods import TrailingWindows
from shelfcast.schedule import Phase, Schedule
from shelfcast.sources.extracts import Extracts
from shelfcast.sources.files import Location
from shelfcast.sources.stored_table import StoredTable, hash_bucket
from shelfcast.sources.workspace import cached, table_once


class LiveForecast:
    """Maintains the last horizon's forecast ``table`` and feature aggregates under ``output``."""

    def __init__(
        self,
        extracts: Extracts,
        models: DataFrame,
        schedule: Schedule,
        output: Location,
    ) -> None:
        anchor = schedule.anchors(Phase.PREDICT).starts[-1]
        self.windows = TrailingWindows.at([anchor], schedule.window_weeks)
        self.table = StoredTable(output / "live_forecast", hash_bucket("sku_id"))
        self._sales = StoredTable(output / "sales_sums", col("data_date"))
        self._traffic = StoredTable(output / "traffic_sums", col("data_date"))
        self._models, self._schedule = models, schedule

        filtered = restrict_to_universe(extracts)
        builders = {
            "relation": lambda: filtered.relation.select("goods_id").distinct(),
            "promotions": lambda: features.aggregate_promotions(
                filtered.promotions, self.windows
            ),
            "goods": lambda: filtered.goods.select("goods_id", "goods_season"),
        }
        writes = (
            partial(table_once, output / "static" / name, builders[name])
            for name in builders
        )
        self._static = replace(
            extracts, **dict(zip(builders, run_concurrently(output.spark, writes)))
        )

    def add(self, sales: DataFrame, traffic: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. A replayed batch is not counted twice, but its SKUs are rescored."""
        sales_agg = filter_listed_skus(
            features.sales_sums(sales, self.windows), self._static.universe
        )
        traffic_agg = filter_by_goods(
            features.traffic_sums(traffic, self.windows), self._static.relation
        )
        with cached(sales_agg), cached(traffic_agg):
            updates = [
                partial(
                    self._sales.add,
                    sales_agg,
                    ["sku_id", "goods_id", "data_date"],
                    batch_id,
                ),
                partial(
                    self._traffic.add, traffic_agg, ["goods_id", "data_date"], batch_id
                ),
            ]
            run_concurrently(sales.sparkSession, updates)
            aggregates = replace(
                self._static, sales=self._sales.read(), traffic=self._traffic.read()
            )
            if not self.table.exists():
                self.table.replace(self._forecast(aggregates))
                return
            # An SKU's features depend on its own sales and on all fact rows for its goods_id.
            updated_goods = sales_agg.select("goods_id").union(
                traffic_agg.select("goods_id")
            )
            skus = (
                filter_by_goods(aggregates.sales, updated_goods)
                .select("sku_id")
                .union(sales_agg.select("sku_id"))
            )
            with cached(skus.distinct()) as affected_skus:
                if not affected_skus.isEmpty():
                    self.table.upsert(
                        self._forecast(replace(aggregates, universe=affected_skus)),
                        ["sku_id"],
                    )

    def _forecast(self, aggregates: Extracts) -> DataFrame:
        """Score the SKUs in ``aggregates.universe``, using only the aggregates for their goods."""
        sku_sales = filter_listed_skus(aggregates.sales, aggregates.universe)
        fact_tables = ("sales", "traffic", "promotions")
        filtered = replace(
            aggregates,
            **{
                name: filter_by_goods(getattr(aggregates, name), sku_sales)
                for name in fact_tables
            },
        )
        totals = features.sku_totals(
            sku_sales, features.goods_totals(filtered, self.windows), self.windows
        )

        recent_sales = sku_sales.groupBy("sku_id").agg(
            F.sum("units").alias("recent_units")
        )
        skus = reindex_to_universe(recent_sales, aggregates.universe).na.fill(0)
        skus = expand_rows(skus, anchor=self.windows.anchors)
        features_df = features.with_feature_vector(skus, totals, self.windows)
        examples = Examples(features_df, self._schedule)
        num_features = len(examples.feature_names)
        predictions = linear.predict(
            examples.of(Phase.PREDICT), self._models, num_features
        )
        return predictions.select("sku_id", "recent_units", "forecast")
