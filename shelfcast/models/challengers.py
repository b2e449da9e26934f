"""Spark ML challenger models, trained per horizon on the same examples as the linear models.

Row normalisation removes an SKU's sales volume, the strongest predictor of future demand. Feature
ratios are invariant to that scaling, so these models use ratios as inputs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, greatest, lit

from shelfcast.cluster import run_concurrently
from shelfcast.operators.examples import LABEL, Examples
from shelfcast.operators.features import SEASONS
from shelfcast.operators.windows import in_window
from shelfcast.schedule import Phase
from shelfcast.sources.workspace import materialize

# Weekly units added to every SKU's rate, so SKUs without recent sales can get a non-zero forecast.
_BASE_RATE = 0.1


def _non_negative_ratio(numerator: str, denominator: str) -> str:
    return f"greatest(try_divide({numerator}, {denominator}), 0D)"


def _build_feature_exprs(window_weeks: Sequence[int]) -> tuple[str, list[str]]:
    """Build SQL expressions for an SKU's recent sales rows per week and for the model features."""
    short_col = partial(in_window, weeks=min(window_weeks))
    long_col = partial(in_window, weeks=max(window_weeks))

    def build_row_count_expr(weeks: int) -> str:
        return f"rint({_non_negative_ratio(in_window('sku_num', weeks), in_window('goods_num_mean', weeks))})"

    ratios = [
        *map(build_row_count_expr, window_weeks),
        *(
            _non_negative_ratio(long_col(name), long_col("goods_num_mean"))
            for name in ("goods_num", "goods_click", "cart_click", "sales_uv")
        ),
        *(
            _non_negative_ratio(short_col(name), long_col(name))
            for name in ("goods_num", "goods_click")
        ),
        _non_negative_ratio(long_col("sku_num"), long_col("goods_num")),
        _non_negative_ratio(
            long_col("goods_price_mean"), long_col("orginal_shop_price_mean")
        ),
    ]
    flags = [
        long_col("promote_price_mean"),
        *(long_col(f"season_{code}") for code in SEASONS),
    ]
    exprs = [
        *(f"log1p({ratio})" for ratio in ratios),
        *(f"sign({flag})" for flag in flags),
    ]
    return f"{build_row_count_expr(max(window_weeks))} / {max(window_weeks)}", exprs


def _prepare_examples(examples: Examples) -> Examples:
    """Derive a ``features`` vector and recent sales ``rate``, materialized for repeated passes."""
    rate_expr, feature_exprs = _build_feature_exprs(examples.schedule.window_weeks)
    df = examples.unpack(examples.rows).selectExpr(
        "sku_id",
        "anchor",
        LABEL,
        f"{rate_expr} + {_BASE_RATE}D AS rate",
        f"array({', '.join(feature_exprs)}) AS signals",
    )
    features_df = materialize(df, "signals").withColumn(
        "features", array_to_vector("signals")
    )
    return Examples(features_df, examples.schedule)


def _fit_predict_per_horizon(
    train_df: DataFrame,
    scoring_df: DataFrame,
    n_horizons: int,
    fit_predict: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Fit on ``train_df`` and score ``scoring_df`` for each horizon concurrently."""
    conditions = [col("horizon") == horizon for horizon in range(1, n_horizons + 1)]
    jobs = (
        partial(fit_predict, train_df.filter(cond), scoring_df.filter(cond))
        for cond in conditions
    )
    return reduce(
        DataFrame.unionByName, run_concurrently(scoring_df.sparkSession, jobs)
    )


def forecast_with_random_forest(
    examples: Examples, n_trees: int, max_depth: int, seed: int
) -> DataFrame:
    """Return ``phase, horizon, sku_id, actual, forecast`` for the training and validation anchors.

    Trees cannot extrapolate beyond the training labels and put all top sellers in one bin, so the
    forest predicts a growth factor on each SKU's recent rate, using that rate as the sample weight.
    """

    def fit_predict(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
        forest = RandomForestRegressor(
            labelCol="growth",
            weightCol="rate",
            numTrees=n_trees,
            maxDepth=max_depth,
            minInstancesPerNode=10,
            bootstrap=False,
            seed=seed,
        )
        growth = greatest(LABEL, lit(0)) / col("rate")
        return forest.fit(train_df.withColumn("growth", growth)).transform(scoring_df)

    prepared = _prepare_examples(examples)
    train_df, validation_df = (
        prepared.of(phase).withColumn("phase", lit(phase.value))
        for phase in (Phase.TRAIN, Phase.VALIDATE)
    )
    scored = _fit_predict_per_horizon(
        train_df,
        train_df.unionByName(validation_df),
        prepared.schedule.horizons,
        fit_predict,
    )
    forecast = (col("prediction") * col("rate")).alias("forecast")
    return scored.select(
        "phase", "horizon", "sku_id", col(LABEL).alias("actual"), forecast
    )


def predict_sale_probabilities(examples: Examples, penalty: float) -> DataFrame:
    """Predict the probability of a sale at the validation anchors using logistic regression.

    Returns ``horizon, sku_id, sold, sale_chance``.
    """
    has_sales = col(LABEL) > 0

    def fit_predict(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
        classifier = LogisticRegression(
            family="binomial", regParam=penalty, tol=1e-4, maxIter=1000
        )
        model = classifier.fit(train_df.withColumn("label", has_sales.cast("double")))
        if model.summary.totalIterations >= classifier.getMaxIter():
            raise RuntimeError(
                "the logistic fit did not converge; a larger penalty would help"
            )
        # Score with an expression to avoid sending the model and training summary to every task.
        terms = (
            col("signals")[i] * float(weight)
            for i, weight in enumerate(model.coefficients)
        )
        return scoring_df.withColumn("log_odds", sum(terms, lit(model.intercept)))

    prepared = _prepare_examples(examples)
    scored = _fit_predict_per_horizon(
        prepared.of(Phase.TRAIN),
        prepared.of(Phase.VALIDATE),
        prepared.schedule.horizons,
        fit_predict,
    )
    probability = (1 / (1 + exp(-col("log_odds")))).alias("sale_chance")
    return scored.select("horizon", "sku_id", has_sales.alias("sold"), probability)
