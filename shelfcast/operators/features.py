"""The 26 sales, promotion, traffic and season features computed per SKU and trailing window.

Each SKU is mapped to the product with the lowest ``goods_id`` among its sales in the window. An SKU
with no sales in the window has no product, and all its features are zero. Means are computed over
rows, not days, and are not weighted by units.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, coalesce, col, count, lit

from shelfcast.functions import ratios
from shelfcast.functions.numbers import to_cents, sum_columns
from shelfcast.operators.catalog import (
    reindex_to_universe,
    filter_listed_skus,
    restrict_to_universe,
)
from shelfcast.operators.cleaning import (
    filter_valid_dates,
    with_parsed_prices,
    with_promotion_dates,
)
from shelfcast.operators.joins import join_lookup, disable_broadcast
from shelfcast.operators.windows import in_window, date_bucket_start, window_totals
from shelfcast.periods import Period, TrailingWindows
from shelfcast.sources.extracts import Extracts
from shelfcast.sources.schemas import CLICK_COLUMNS, PROMOTION_TIMES, TRAFFIC_COUNTS
from shelfcast.sources.workspace import materialize

# The features of one window, in the order of table columns and model coefficients.
BLOCK_FEATURES = (
    "goods_num_mean",
    "goods_price_mean",
    "orginal_shop_price_mean",
    "sku_discount",
    "sku_num",
    "goods_num",
    "sku_sale_percent_in_goods",
    "promote_price_mean",
    "promote_discount_mean",
    "goods_click",
    "cart_click",
    "favorites_click",
    "sales_uv",
    "total_click",
    "goods_click_percent",
    "goods_cart_click_percent",
    "goods_fav_click_percent",
    "goods_click_per_uv",
    "goods_cart_click_per_uv",
    "goods_fav_click_per_uv",
    "goods_num_per_uv",
    "season_0",
    "season_1",
    "season_2",
    "season_3",
    "season_4",
)

# Season codes: 0 is all year, 1 to 4 are spring to winter.
SEASONS = (0, 1, 2, 3, 4)

# Partial aggregates used to compute means: sums (prices in cents) and non-null counts.
SALES_SUMS = (
    "n_rows",
    "units",
    "n_units",
    "paid_cents",
    "n_paid",
    "list_cents",
    "n_list",
)
PROMOTION_SUMS = ("n_promotions", "offer_cents", "n_offer", "usual_cents", "n_usual")
_GOODS_SUMS = ("goods_units", *TRAFFIC_COUNTS, *PROMOTION_SUMS)


def _price_sums(column: str, name: str) -> list[Column]:
    return [
        F.sum(to_cents(col(column))).alias(f"{name}_cents"),
        count(column).alias(f"n_{name}"),
    ]


def sales_sums(sales: DataFrame, windows: TrailingWindows) -> DataFrame:
    """Compute ``SALES_SUMS`` per SKU, product and date bucket. Sums are additive across batches."""
    valid_sales = with_parsed_prices(
        filter_valid_dates(sales, windows.period).filter(col("sku_id").isNotNull())
    )
    date_bucket = date_bucket_start("data_date", windows.periods).alias("data_date")
    return valid_sales.groupBy("sku_id", "goods_id", date_bucket).agg(
        count("*").alias("n_rows"),
        F.sum("goods_num").alias("units"),
        count("goods_num").alias("n_units"),
        *_price_sums("goods_price", "paid"),
        *_price_sums("orginal_shop_price", "list"),
    )


def traffic_sums(traffic: DataFrame, windows: TrailingWindows) -> DataFrame:
    """Sum traffic counts per product and date bucket. Sums are additive across batches."""
    valid_traffic = filter_valid_dates(traffic, windows.period).filter(
        col("goods_id").isNotNull()
    )
    date_bucket = date_bucket_start("data_date", windows.periods).alias("data_date")
    return valid_traffic.groupBy("goods_id", date_bucket).agg(
        *sum_columns(TRAFFIC_COUNTS)
    )


def filter_promotions_within(promotions: DataFrame, period: Period) -> DataFrame:
    """Return promotions fully contained in ``period``, with their start and end as dates."""
    start, end = map(col, PROMOTION_TIMES)
    return with_promotion_dates(promotions).filter(
        (start >= period.start) & (end < period.end)
    )


def aggregate_promotions(promotions: DataFrame, windows: TrailingWindows) -> DataFrame:
    """Compute ``PROMOTION_SUMS`` per product and ``first_day`` and ``last_day`` date buckets."""
    start, end = PROMOTION_TIMES
    valid_promotions = filter_promotions_within(promotions, windows.period).filter(
        col("goods_id").isNotNull()
    )
    return valid_promotions.groupBy(
        "goods_id",
        date_bucket_start(start, windows.periods).alias("first_day"),
        date_bucket_start(end, windows.periods).alias("last_day"),
    ).agg(
        count("*").alias("n_promotions"),
        *_price_sums("promote_price", "offer"),
        *_price_sums("shop_price", "usual"),
    )


def preaggregate_facts(extracts: Extracts, windows: TrailingWindows) -> Extracts:
    """Replace the three fact tables with the partial aggregates needed for ``windows``.

    The sales aggregates are materialized because both SKU and product totals read them.
    """
    return replace(
        extracts,
        sales=materialize(sales_sums(extracts.sales, windows), "sales-sums"),
        traffic=traffic_sums(extracts.traffic, windows),
        promotions=aggregate_promotions(extracts.promotions, windows),
    )


def season_flags(season: str) -> dict[str, str]:
    """Build SQL expressions that one-hot encode the season. Unknown codes produce all zeros."""
    return {f"season_{code}": f"if({season} = {code}, 1D, 0D)" for code in SEASONS}


def find_unknown_seasons(goods: DataFrame) -> DataFrame:
    """Return products whose season code is non-null and not in ``SEASONS``."""
    return goods.filter(~col("goods_season").isin(*SEASONS)).select(
        "goods_id", "goods_season"
    )


def _goods_struct(weeks: int) -> str:
    """Build the SQL expression for a struct of product-level metrics in one window."""
    window_col = partial(in_window, weeks=weeks)
    fields = [
        "goods_season",
        *(f"{window_col(name)} AS {name}" for name in ("goods_units", *TRAFFIC_COUNTS)),
        f"{ratios.mean_price(window_col('offer_cents'), window_col('n_offer'))} AS offer_price",
        f"{ratios.mean_price(window_col('usual_cents'), window_col('n_usual'))} AS usual_price",
    ]
    return f"struct({', '.join(fields)}) AS {window_col('goods')}"


def goods_totals(aggregates: Extracts, windows: TrailingWindows) -> DataFrame:
    """Return season, units, traffic and mean offer prices per anchor and product, one struct per window.

    ``aggregates`` comes from :func:`preaggregate_facts`. Product units include every SKU it contains,
    so restricting it to the universe changes the features of SKUs that share a product with unlisted
    SKUs. The three fact tables are unioned and aggregated together to avoid joining them.
    """
    units = aggregates.sales.select(
        "goods_id", "data_date", col("units").alias("goods_units")
    )
    facts = (
        units.unionByName(aggregates.traffic, allowMissingColumns=True)
        .withColumns(dict.fromkeys(("first_day", "last_day"), col("data_date")))
        .unionByName(aggregates.promotions, allowMissingColumns=True)
    )
    bucket_totals = facts.groupBy("goods_id", "first_day", "last_day").agg(
        *sum_columns(_GOODS_SUMS)
    )
    totals = window_totals(
        bucket_totals, ["goods_id"], _GOODS_SUMS, windows, "first_day", "last_day"
    )
    with_season = totals.join(
        aggregates.goods.select("goods_id", "goods_season"), "goods_id", "left"
    )
    return with_season.selectExpr(
        "anchor", "goods_id", *map(_goods_struct, windows.lengths)
    )


def _min_goods_struct(weeks: int) -> Column:
    """Select the struct of the lowest ``goods_id`` that an SKU sold under in one window."""
    goods = in_window("goods", weeks)
    n_rows = in_window("n_rows", weeks)
    return F.expr(f"min_by({goods}, if({n_rows} > 0, goods_id, NULL)) AS {goods}")


def sku_totals(
    sales: DataFrame, goods: DataFrame, windows: TrailingWindows
) -> DataFrame:
    """Compute :func:`feature_expressions` inputs per anchor and SKU with sales in the longest window.

    Takes the outputs of :func:`sales_sums` and :func:`goods_totals`. Rows stay at SKU-product
    grain until the final aggregation, so no hot SKU or product has to fit into a single task.
    """
    sku_goods_totals = window_totals(sales, ["sku_id", "goods_id"], SALES_SUMS, windows)
    sku_sums = sum_columns(
        in_window(name, w) for w in windows.lengths for name in SALES_SUMS
    )
    joined = join_lookup(sku_goods_totals, goods, ["anchor", "goods_id"])
    return joined.groupBy("sku_id", "anchor").agg(
        *sku_sums, *map(_min_goods_struct, windows.lengths)
    )


def listed_sku_totals(extracts: Extracts, windows: TrailingWindows) -> DataFrame:
    """Compute :func:`sku_totals` for listed SKUs. Product totals still include unlisted SKUs."""
    aggregates = preaggregate_facts(extracts, windows)
    return sku_totals(
        filter_listed_skus(aggregates.sales, aggregates.universe),
        goods_totals(aggregates, windows),
        windows,
    )


def restricted_sku_totals(aggregates: Extracts, windows: TrailingWindows) -> DataFrame:
    """Compute :func:`sku_totals` for the models, from extracts restricted to the universe.

    Filtering the output of :func:`preaggregate_facts` matches filtering the facts, with fewer rows.
    """
    restricted = restrict_to_universe(aggregates)
    return sku_totals(restricted.sales, goods_totals(restricted, windows), windows)


def feature_expressions(weeks: int) -> dict[str, str]:
    """Build one window's SQL feature expressions over :func:`sku_totals`. Nulls default to 0."""
    window_col = partial(in_window, weeks=weeks)
    goods = window_col("goods")
    paid_price = ratios.mean_price(window_col("paid_cents"), window_col("n_paid"))
    list_price = ratios.mean_price(window_col("list_cents"), window_col("n_list"))
    offer_price = f"{goods}.offer_price"
    regular_price = f"{goods}.usual_price"
    goods_units = f"{goods}.goods_units"
    buyers = f"{goods}.sales_uv"
    clicks = [f"{goods}.{name}" for name in CLICK_COLUMNS]
    exprs = {
        "goods_num_mean": ratios.divide_or_null(
            window_col("units"), window_col("n_units")
        ),
        "goods_price_mean": paid_price,
        "orginal_shop_price_mean": list_price,
        "sku_discount": ratios.discount_ratio(paid_price, list_price),
        "sku_num": window_col("units"),
        "goods_num": goods_units,
        "sku_sale_percent_in_goods": ratios.divide_or_null(
            window_col("units"), goods_units
        ),
        "promote_price_mean": offer_price,
        "promote_discount_mean": ratios.discount_ratio(offer_price, regular_price),
        **{name: f"{goods}.{name}" for name in TRAFFIC_COUNTS},
        **ratios.click_total_and_shares(*clicks),
        **ratios.clicks_per_buyer(*clicks, buyers),
        "goods_num_per_uv": ratios.divide_or_null(goods_units, buyers),
        **season_flags(f"{goods}.goods_season"),
    }
    return {name: f"coalesce({exprs[name]}, 0D)" for name in BLOCK_FEATURES}


def feature_names(window_weeks: Sequence[int]) -> list[str]:
    """Return the columns of :func:`multi_window_select_exprs`, grouped by window, shortest first."""
    return [
        in_window(name, w) for w in sorted(set(window_weeks)) for name in BLOCK_FEATURES
    ]


def single_window_select_exprs(weeks: int) -> list[str]:
    """Build select expressions for one window's features, aliased to their base names."""
    return [f"{expr} AS {name}" for name, expr in feature_expressions(weeks).items()]


def multi_window_select_exprs(windows: TrailingWindows) -> list[str]:
    """Build select expressions for the features of all window lengths in wide format."""
    return [
        f"{expr} AS {in_window(name, weeks)}"
        for weeks in windows.lengths
        for name, expr in feature_expressions(weeks).items()
    ]


def wide_features(extracts: Extracts, windows: TrailingWindows) -> DataFrame:
    """Return ``anchor, sku_id`` and the features of all windows for every anchor and listed SKU."""
    totals = listed_sku_totals(extracts, windows)
    reindexed = reindex_to_universe(totals, extracts.universe, anchor=windows.anchors)
    return reindexed.selectExpr("anchor", "sku_id", *multi_window_select_exprs(windows))


def with_feature_vector(
    df: DataFrame, totals: DataFrame, windows: TrailingWindows
) -> DataFrame:
    """Add a ``features`` array covering all windows to ``df``, joining on ``sku_id, anchor``.

    The array is L2-normalized unless it is all zeros. Spark copies it as one contiguous block of
    bytes, so downstream steps avoid per-feature overhead.
    """
    return fill_null_feature_vectors(
        with_nullable_feature_vector(df, totals, windows), windows.lengths
    )


def with_nullable_feature_vector(
    df: DataFrame, totals: DataFrame, windows: TrailingWindows
) -> DataFrame:
    """Like :func:`with_feature_vector`, but use null for SKUs without sales to save space."""
    feature_cols = feature_names(windows.lengths)
    join_keys = ["sku_id", "anchor"]
    sum_of_squares = " + ".join(f"{name} * {name}" for name in feature_cols)
    scaled = ", ".join(f"{name} * scale" for name in feature_cols)
    vectors = (
        totals.selectExpr(*join_keys, *multi_window_select_exprs(windows))
        .selectExpr("*", f"coalesce(try_divide(1, sqrt({sum_of_squares})), 0) AS scale")
        .selectExpr(*join_keys, f"array({scaled}) AS features")
    )
    return df.join(disable_broadcast(vectors), join_keys, "left")


def fill_null_feature_vectors(df: DataFrame, window_weeks: Sequence[int]) -> DataFrame:
    """Replace null ``features`` from :func:`with_nullable_feature_vector` with zero vectors."""
    zeros = array_repeat(lit(0.0), len(feature_names(window_weeks)))
    return df.withColumn("features", coalesce("features", zeros))
