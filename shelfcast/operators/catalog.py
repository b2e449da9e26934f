"""Operators for the product hierarchy and the *universe*: the SKUs listed for forecasting."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfcast.functions.literals import expand_rows
from shelfcast.operators.joins import join_lookup
from shelfcast.sources.extracts import Extracts


def filter_listed_skus(df: DataFrame, universe: DataFrame) -> DataFrame:
    """Keep rows whose SKU is in the universe, without modifying or duplicating them."""
    return df.join(universe.select("sku_id"), "sku_id", "left_semi").to(df.schema)


def filter_by_goods(df: DataFrame, goods: DataFrame) -> DataFrame:
    """Keep rows whose ``goods_id`` is in ``goods``, which may contain duplicate IDs."""
    goods_ids = goods.select("goods_id").distinct()
    return join_lookup(df, goods_ids, "goods_id", "left_semi").to(df.schema)


def restrict_to_universe(extracts: Extracts) -> Extracts:
    """Filter SKU-level tables to listed SKUs, and goods-level tables to those SKUs' goods."""
    relation = filter_listed_skus(extracts.relation, extracts.universe)
    return replace(
        extracts,
        relation=relation,
        sales=filter_listed_skus(extracts.sales, extracts.universe),
        traffic=filter_by_goods(extracts.traffic, relation),
        promotions=filter_by_goods(extracts.promotions, relation),
        goods=filter_by_goods(extracts.goods, relation),
    )


def reindex_to_universe(
    df: DataFrame, universe: DataFrame, **extra_keys: Iterable[int | date]
) -> DataFrame:
    """Align ``df`` with the universe, dropping unlisted SKUs and adding missing ones with nulls.

    Each keyword names an additional key column and the values for which every SKU needs a row.
    """
    expected_keys = expand_rows(universe.select("sku_id"), **extra_keys)
    return expected_keys.join(df, expected_keys.columns, "left")


def sku_segments(relation: DataFrame, goods: DataFrame) -> DataFrame:
    """Return ``sku_id, goods_id, goods_season, category_id``, with nulls for unmatched goods."""
    attributes = goods.select("goods_id", "goods_season", "category_id")
    return relation.select("sku_id", "goods_id").join(attributes, "goods_id", "left")


def add_listed_skus(relation: DataFrame, universe: DataFrame) -> DataFrame:
    """Add listed SKUs missing from ``relation``, and flag all SKUs in the universe as ``listed``."""
    listed_skus = universe.select("sku_id", lit(True).alias("listed"))
    return relation.join(listed_skus, "sku_id", "full").na.fill({"listed": False})
