"""Intermediate results of a forecast run, exposed as one job per step.

Use these jobs to trace an unexpected feature or forecast back to its source rows. Steps that
operate on a single feature window specify it with ``anchor`` and ``weeks``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, avg, col, explode, lit, map_from_arrays

from shelfcast.functions import dates, numbers, ratios
from shelfcast.models import linear
from shelfcast.operators import (
    accuracy,
    catalog,
    demand,
    envelope,
    examples,
    features,
    forecasts,
    ingestion,
    profiles,
    promotions,
)
from shelfcast.operators.cleaning import filter_valid_dates, with_parsed_prices
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.windows import window_totals
from shelfcast.periods import Period, TrailingWindows, Weeks
from shelfcast.schedule import (
    DEFAULT_SCHEDULE,
    HISTORY_MONTHS,
    HISTORY_WEEKS,
    SAVED_FORECAST_WEEKS,
    Phase,
    Schedule,
)
from shelfcast.sources.csv_tables import save_csv
from shelfcast.sources.extracts import Extracts, read_table, read_tables
from shelfcast.sources.forecast_files import forecast_name, new_run_id
from shelfcast.sources.raw_lines import SALES_FILES, read_lines
from shelfcast.sources.reports import BadDataError
from shelfcast.sources.schemas import (
    CLICK_COLUMNS,
    GOODS,
    PRICE_COLUMNS,
    PROMOTION_TIMES,
    PROMOTIONS,
    RELATION,
    SALES,
    SAVED_FORECASTS,
    TRAFFIC,
    TRAFFIC_COUNTS,
    UNIVERSE,
)
from shelfcast.sources.workspace import materialize, output_folder

_ANCHOR = DEFAULT_SCHEDULE.train_from
_WEEKS = min(DEFAULT_SCHEDULE.window_weeks)


# File I/O


def csv_scan_raw(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split each line of the sales files into raw string columns by position."""
    fields = ingestion.extract_sales_fields(read_lines(spark, input_dir, SALES_FILES))
    return fields.select("file_name", *SALES.columns)


def csv_sink(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the product catalog, including free text, to the ``goods`` CSV and read it back."""
    output = output_folder(spark, output_dir, "csv_sink")
    return save_csv(read_table(spark, input_dir, GOODS), output / "goods")


def sales_sink(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sales for the SKU universe, with parsed prices, to the ``listed_sales`` CSV."""
    sales = with_parsed_prices(semi_join_sku(spark, input_dir)).select(SALES.columns)
    return save_csv(
        sales, output_folder(spark, output_dir, "sales_sink") / "listed_sales"
    )


def forecast_sink(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_id: str | None = None,
) -> DataFrame:
    """Write the latest saved forecast for each SKU to ``submit_<run_id>``."""
    output = output_folder(spark, output_dir, "forecast_sink")
    latest = forecasts.latest_per_sku(read_table(spark, input_dir, SAVED_FORECASTS))
    return save_csv(
        latest.drop("run_id"), output / forecast_name(run_id or new_run_id())
    )


# Value conversions


def parse_price(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each distinct raw paid price with its row count and parsed value."""
    price_counts = read_table(spark, input_dir, SALES).groupBy("goods_price").count()
    return price_counts.withColumn("price", numbers.parse_price(col("goods_price")))


def format_price(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return sales with prices formatted as in the corrected file."""
    sales = with_parsed_prices(read_table(spark, input_dir, SALES))
    return sales.withColumns(
        {name: numbers.format_price(col(name)) for name in PRICE_COLUMNS}
    )


def date_key_convert(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert each distinct raw sales date key to a date and back to a key."""
    key_counts = read_table(spark, input_dir, SALES).groupBy("data_date").count()
    days = key_counts.withColumn("day", dates.date_from_key("data_date"))
    return days.withColumn("day_key", dates.key_from_date(col("day")))


def dashed_date_to_key(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return promotions with their timestamps truncated to unvalidated date keys."""
    date_keys = {name: dates.key_from_iso_date(col(name)) for name in PROMOTION_TIMES}
    return read_table(spark, input_dir, PROMOTIONS).withColumns(date_keys)


def date_shift(
    spark: SparkSession, input_dir: str, *, lead_days: int = DEFAULT_SCHEDULE.lead_days
) -> DataFrame:
    """Return the label week for each sales date, using that date as the anchor."""
    days = filter_valid_dates(
        read_table(spark, input_dir, SALES).select("data_date").distinct()
    )
    return days.select(col("data_date").alias("anchor")).withColumns(
        dates.label_week(lead_days)
    )


def season_one_hot(
    spark: SparkSession, input_dir: str, *, strict: bool = False
) -> DataFrame:
    """One-hot encode each product's season as five flags. If ``strict``, raise on unknown codes."""
    goods = read_table(spark, input_dir, GOODS)
    if strict and not features.find_unknown_seasons(goods).isEmpty():
        raise BadDataError("some goods have an unknown season code")
    return goods.selectExpr(
        "goods_id", *ratios.zero_filled_exprs(features.season_flags("goods_season"))
    )


# Input selection


def project_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select the three sales columns used to compute labels, caps and baselines."""
    return read_table(spark, input_dir, SALES).select(
        "sku_id", "data_date", "goods_num"
    )


def semi_join_sku(spark: SparkSession, input_dir: str) -> DataFrame:
    """Filter sales to SKUs in the universe."""
    return catalog.filter_listed_skus(*read_tables(spark, input_dir, SALES, UNIVERSE))


def semi_join_goods(spark: SparkSession, input_dir: str) -> DataFrame:
    """Filter traffic to products with a SKU in the universe."""
    traffic, relation, universe = read_tables(
        spark, input_dir, TRAFFIC, RELATION, UNIVERSE
    )
    return catalog.filter_by_goods(
        traffic, catalog.filter_listed_skus(relation, universe)
    )


def filter_half_open(
    spark: SparkSession, input_dir: str, *, anchor: date = _ANCHOR, weeks: int = _WEEKS
) -> DataFrame:
    """Return cleaned sales in a feature window, which ends the day before its anchor."""
    return with_parsed_prices(
        filter_valid_dates(
            read_table(spark, input_dir, SALES), Period.before(anchor, weeks)
        )
    )


def filter_closed(
    spark: SparkSession,
    input_dir: str,
    *,
    first: date = HISTORY_MONTHS.start,
    last: date = HISTORY_MONTHS.period.last,
) -> DataFrame:
    """Return cleaned sales dated from ``first`` to ``last``, inclusive."""
    return with_parsed_prices(
        filter_valid_dates(
            read_table(spark, input_dir, SALES), Period.through(first, last)
        )
    )


def filter_contained_interval(
    spark: SparkSession, input_dir: str, *, anchor: date = _ANCHOR, weeks: int = _WEEKS
) -> DataFrame:
    """Return promotions fully contained in a feature window; only these feed its features."""
    raw_promotions = read_table(spark, input_dir, PROMOTIONS)
    return features.filter_promotions_within(
        raw_promotions, Period.before(anchor, weeks)
    )


def anchored_weeks(
    spark: SparkSession, input_dir: str, *, history: Weeks = HISTORY_WEEKS
) -> DataFrame:
    """Map each sales date in ``history`` to its week number and week start date."""
    days = (
        filter_valid_dates(read_table(spark, input_dir, SALES), history.period)
        .groupBy("data_date")
        .count()
    )
    day = col("data_date")
    return days.select(
        "*",
        dates.week_number(day, history.start).alias("week"),
        dates.week_start(day, history.start).alias("week_start"),
    )


def weekly_mean(
    spark: SparkSession, input_dir: str, *, history: Weeks = HISTORY_WEEKS
) -> DataFrame:
    """Compute the mean quantity per sales row for each week in ``history``."""
    return profiles.weekly_means(read_table(spark, input_dir, SALES), history)


def mean_of_weekly_means(
    spark: SparkSession, input_dir: str, *, history: Weeks = HISTORY_WEEKS
) -> DataFrame:
    """Average the weekly mean quantity per sales row, weighting all weeks with sales equally."""
    weekly_means = weekly_mean(spark, input_dir, history=history)
    return weekly_means.agg(avg("mean_units").alias("mean_of_weekly_means"))


# Feature block components


def sku_units_in_range(
    spark: SparkSession, input_dir: str, *, anchor: date = _ANCHOR, weeks: int = _WEEKS
) -> DataFrame:
    """Sum units in a window for each SKU in the universe; null if it has no sales rows there."""
    sales, universe = read_tables(spark, input_dir, SALES, UNIVERSE)
    units_sold = demand.sum_units_by_period(
        sales, {"units": Period.before(anchor, weeks)}
    )
    return catalog.reindex_to_universe(units_sold, universe)


def sku_sale_means(
    spark: SparkSession, input_dir: str, *, anchor: date = _ANCHOR, weeks: int = _WEEKS
) -> DataFrame:
    """Compute each SKU's mean quantity, paid price and list price in a window."""
    windows = TrailingWindows.at([anchor], [weeks])
    sales_totals = features.sales_sums(read_table(spark, input_dir, SALES), windows)
    sku_totals = sales_totals.groupBy("sku_id").agg(
        *numbers.sum_columns(features.SALES_SUMS)
    )
    return sku_totals.selectExpr(
        "sku_id",
        f"{ratios.divide_or_null('units', 'n_units')} AS goods_num_mean",
        f"{ratios.mean_price('paid_cents', 'n_paid')} AS goods_price_mean",
        f"{ratios.mean_price('list_cents', 'n_list')} AS orginal_shop_price_mean",
    )


def discount_ratio(
    spark: SparkSession, input_dir: str, *, anchor: date = _ANCHOR, weeks: int = _WEEKS
) -> DataFrame:
    """Compute each SKU's ratio of mean paid price to mean list price in a window."""
    discount = ratios.discount_ratio(*(f"{name}_mean" for name in PRICE_COLUMNS))
    means = sku_sale_means(spark, input_dir, anchor=anchor, weeks=weeks)
    return means.selectExpr(
        "sku_id", *ratios.zero_filled_exprs({"sku_discount": discount})
    )


def _sku_units(spark: SparkSession, input_dir: str, window: Period) -> DataFrame:
    sales = filter_valid_dates(read_table(spark, input_dir, SALES), window)
    return profiles.sku_units_by_goods(sales)


def sku_goods_totals(
    spark: SparkSession, input_dir: str, *, anchor: date = _ANCHOR, weeks: int = _WEEKS
) -> DataFrame:
    """Sum units in a window by product and SKU, adding product subtotals with a null ``sku_id``."""
    units = _sku_units(spark, input_dir, Period.before(anchor, weeks))
    grouped = units.groupingSets(
        [["goods_id", "sku_id"], ["goods_id"]], "goods_id", "sku_id"
    )
    return grouped.agg(F.sum("sku_num").alias("units"))


def attach_parent_total(
    spark: SparkSession, input_dir: str, *, anchor: date = _ANCHOR, weeks: int = _WEEKS
) -> DataFrame:
    """Return each SKU's units in a window with the total for the product it was sold under."""
    return profiles.with_goods_total(
        _sku_units(spark, input_dir, Period.before(anchor, weeks))
    )


def goods_promo_means(
    spark: SparkSession, input_dir: str, *, anchor: date = _ANCHOR, weeks: int = _WEEKS
) -> DataFrame:
    """Compute each product's mean promotional price, regular price and discount in a window."""
    window = TrailingWindows.at([anchor], [weeks])
    means = promotions.window_means(read_table(spark, input_dir, PROMOTIONS), window)
    return means.drop("anchor", "window_weeks")


def goods_traffic_totals(
    spark: SparkSession, input_dir: str, *, anchor: date = _ANCHOR, weeks: int = _WEEKS
) -> DataFrame:
    """Sum each product's click and buyer counts in a window."""
    window = TrailingWindows.at([anchor], [weeks])
    return features.traffic_sums(read_table(spark, input_dir, TRAFFIC), window).drop(
        "data_date"
    )


def click_mix(
    spark: SparkSession, input_dir: str, *, anchor: date = _ANCHOR, weeks: int = _WEEKS
) -> DataFrame:
    """Compute each product's total clicks in a window and the share of each click type."""
    totals = goods_traffic_totals(spark, input_dir, anchor=anchor, weeks=weeks)
    return totals.selectExpr(
        "goods_id",
        *ratios.zero_filled_exprs(ratios.click_total_and_shares(*CLICK_COLUMNS)),
    )


def per_buyer_ratios(
    spark: SparkSession, input_dir: str, *, anchor: date = _ANCHOR, weeks: int = _WEEKS
) -> DataFrame:
    """Compute clicks and units per buyer for each product with traffic in a window."""
    sku_units = _sku_units(spark, input_dir, Period.before(anchor, weeks))
    goods_units = sku_units.groupBy("goods_id").agg(F.sum("sku_num").alias("units"))
    totals = goods_traffic_totals(spark, input_dir, anchor=anchor, weeks=weeks)
    ratio_exprs = ratios.clicks_per_buyer(*TRAFFIC_COUNTS)
    ratio_exprs["goods_num_per_uv"] = ratios.divide_or_null("units", "sales_uv")
    joined = totals.join(goods_units, "goods_id", "left")
    return joined.selectExpr("goods_id", *ratios.zero_filled_exprs(ratio_exprs))


def enrich_by_goods(
    spark: SparkSession, input_dir: str, *, anchor: date = _ANCHOR, weeks: int = _WEEKS
) -> DataFrame:
    """Enrich each catalog SKU with its product's season, category and traffic in a window."""
    relation, goods = read_tables(spark, input_dir, RELATION, GOODS)
    totals = goods_traffic_totals(spark, input_dir, anchor=anchor, weeks=weeks)
    attributes = goods.select("goods_id", "goods_season", "category_id")
    goods_lookup = attributes.join(totals, "goods_id", "full")
    return join_lookup(relation.select("sku_id", "goods_id"), goods_lookup, "goods_id")


def trailing_windows(
    spark: SparkSession, input_dir: str, *, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Sum each SKU's units for every window length at anchors where it has prior sales."""
    windows = schedule.windows(*Phase)
    daily_units = demand.daily_units(
        read_table(spark, input_dir, SALES), windows.period
    )
    return window_totals(daily_units, ["sku_id"], ["units"], windows)


def rename_columns(
    spark: SparkSession, input_dir: str, *, anchor: date = _ANCHOR, weeks: int = _WEEKS
) -> DataFrame:
    """Return one window's features with the column names used by the models."""
    window = TrailingWindows.at([anchor], [weeks])
    return features.wide_features(Extracts.read(spark, input_dir), window)


# Models


def weekly_label(
    spark: SparkSession, input_dir: str, *, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Build labels for each SKU in the universe at every anchor in the schedule."""
    return examples.build_labels(
        *read_tables(spark, input_dir, SALES, UNIVERSE), schedule, *Phase
    )


def l2_normalize(
    spark: SparkSession, input_dir: str, *, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Return the normalized features used as model input at the prediction anchors."""
    dataset = examples.Examples.build(
        Extracts.read(spark, input_dir), schedule, Phase.PREDICT
    )
    return dataset.unpack(dataset.of(Phase.PREDICT)).drop(examples.LABEL)


def ols_fit(
    spark: SparkSession, input_dir: str, *, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Fit a model for the first training anchor only and return its coefficients by name."""
    extracts = Extracts.read(spark, input_dir)
    dataset = examples.Examples.build(
        extracts, replace(schedule, horizons=1), Phase.TRAIN
    )
    terms = lit(["intercept", *dataset.feature_names])
    weights = map_from_arrays(terms, array_prepend("coef", col("intercept")))
    return linear.fit_horizons(dataset).select(explode(weights).alias("term", "weight"))


def ols_predict(
    spark: SparkSession, input_dir: str, *, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Return raw model predictions, before negative values are clipped to 0."""
    extracts = Extracts.read(spark, input_dir)
    with examples.cached_examples(
        extracts, schedule, Phase.TRAIN, Phase.PREDICT
    ) as dataset:
        models = materialize(linear.fit_horizons(dataset), "models")
        predictions = linear.predict(
            dataset.of(Phase.PREDICT), models, len(dataset.feature_names)
        )
        return materialize(
            predictions.select("horizon", "sku_id", "prediction"), "predictions"
        )


# Saved forecasts


def _transform_week_columns(
    spark: SparkSession, input_dir: str, change: Callable[[Column], Column]
) -> DataFrame:
    saved = read_table(spark, input_dir, SAVED_FORECASTS)
    return saved.withColumns(
        {week: change(col(week)) for week in forecasts.weeks_of(saved)}
    )


def fill_zero(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return saved forecasts with nulls and NaNs replaced by 0."""
    return read_table(spark, input_dir, SAVED_FORECASTS).na.fill(0.0)


def zero_infinite(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return saved forecasts with non-finite values replaced by 0, as used for blending."""
    return _transform_week_columns(spark, input_dir, numbers.finite_or_zero)


def floor_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return saved forecasts with negative values clipped to 0."""
    return _transform_week_columns(spark, input_dir, numbers.not_negative)


def align_to_universe(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reindex the latest saved forecasts to the SKU universe, with nulls for missing SKUs."""
    saved, universe = read_tables(spark, input_dir, SAVED_FORECASTS, UNIVERSE)
    return catalog.reindex_to_universe(forecasts.latest_per_sku(saved), universe)


def attach_sku_stats(
    spark: SparkSession, input_dir: str, *, history: Weeks = HISTORY_WEEKS
) -> DataFrame:
    """Join each saved forecast to its SKU's sales statistics and cap."""
    saved, sales, universe = read_tables(
        spark, input_dir, SAVED_FORECASTS, SALES, UNIVERSE
    )
    return saved.join(
        envelope.sales_envelope(sales, universe, history), "sku_id", "left"
    )


def align_columns(
    spark: SparkSession, input_dir: str, *, weeks: Weeks = SAVED_FORECAST_WEEKS
) -> DataFrame:
    """Pair each scorable saved forecast value with the actual units sold for its SKU and week."""
    saved, sales, universe = read_tables(
        spark, input_dir, SAVED_FORECASTS, SALES, UNIVERSE
    )
    return accuracy.filter_scored_cells(
        accuracy.build_forecast_cells(saved, sales, universe, weeks)
    )


def forecast_mse(
    spark: SparkSession, input_dir: str, *, weeks: Weeks = SAVED_FORECAST_WEEKS
) -> DataFrame:
    """Compute each saved run's mean squared error per week."""
    saved, sales, universe = read_tables(
        spark, input_dir, SAVED_FORECASTS, SALES, UNIVERSE
    )
    return accuracy.compute_run_errors(
        accuracy.build_forecast_cells(saved, sales, universe, weeks)
    )


def forecast_mse_total(
    spark: SparkSession, input_dir: str, *, weeks: Weeks = SAVED_FORECAST_WEEKS
) -> DataFrame:
    """Score each saved run as the sum of its weekly MSEs, or null if any week's MSE is missing."""
    weekly_mse = forecast_mse(spark, input_dir, weeks=weeks)
    return weekly_mse.groupBy("run_id").agg(
        accuracy.sum_if_complete("mse").alias("total_mse")
    )
