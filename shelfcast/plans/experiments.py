"""Jobs that evaluate alternative models using the linear forecast's features and schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models import ablation, challengers, cold_start, huber, ridge
from shelfcast.operators.catalog import sku_segments
from shelfcast.operators.examples import (
    LABEL,
    Examples,
    cached_examples,
    estimate_feature_bytes,
)
from shelfcast.schedule import DEFAULT_SCHEDULE, Phase, Schedule
from shelfcast.sources.extracts import Extracts
from shelfcast.sources.workspace import materialize, output_folder, save_table


def robust_horizon_models(
    spark: SparkSession,
    input_dir: str,
    *,
    schedule: Schedule = DEFAULT_SCHEDULE,
    threshold: float = 1.0,
    penalty: float = 1e-4,
) -> DataFrame:
    """Fit the linear models with Huber loss, which is linear above ``threshold`` units of error."""
    extracts = Extracts.read(spark, input_dir)
    examples = Examples.build(extracts, schedule, Phase.TRAIN)
    train_df = examples.of(Phase.TRAIN)
    n_bytes = estimate_feature_bytes(extracts.universe, schedule, Phase.TRAIN)
    return huber.fit_horizons(
        train_df, len(examples.feature_names), LABEL, threshold, penalty, n_bytes
    )


def ridge_model_selection(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    schedule: Schedule = DEFAULT_SCHEDULE,
    exponents: tuple[int, ...] = tuple(range(-6, 1)),
) -> DataFrame:
    """Fit ridge models with penalties of ``10 ** exponent`` and flag the best by validation error.

    All candidates are saved as ``ridge_models``.
    """
    output = output_folder(spark, output_dir, "ridge_model_selection")
    extracts = Extracts.read(spark, input_dir)
    with cached_examples(extracts, schedule, Phase.TRAIN, Phase.VALIDATE) as examples:
        models = save_table(
            ridge.fit_regularisation_path(examples, exponents), output / "ridge_models"
        )
        return materialize(ridge.compare_penalties(examples, models), "ridge")


def category_models(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    schedule: Schedule = DEFAULT_SCHEDULE,
    penalty: float = 1e-4,
) -> DataFrame:
    """Fit a ridge model for every category and horizon, and validate each on its own SKUs.

    The models are saved as ``category_models``. SKUs without a category share one model.
    """
    output = output_folder(spark, output_dir, "category_models")
    extracts = Extracts.read(spark, input_dir)
    categories = sku_segments(extracts.relation, extracts.goods).select(
        "sku_id", "category_id"
    )
    phases = Phase.TRAIN, Phase.VALIDATE
    with cached_examples(extracts, schedule, *phases, per_sku=categories) as examples:
        models = save_table(
            ridge.fit_category_models(examples, penalty), output / "category_models"
        )
        return materialize(
            ridge.validate_category_models(examples, models), "categories"
        )


def nonlinear_forecast(
    spark: SparkSession,
    input_dir: str,
    *,
    schedule: Schedule = DEFAULT_SCHEDULE,
    trees: int = 8,
    depth: int = 6,
    seed: int = 1,
) -> DataFrame:
    """Run random forests as challengers to the linear models on training and validation weeks."""
    extracts = Extracts.read(spark, input_dir)
    examples = Examples.build(extracts, schedule, Phase.TRAIN, Phase.VALIDATE)
    return challengers.forecast_with_random_forest(examples, trees, depth, seed)


def sale_probability(
    spark: SparkSession,
    input_dir: str,
    *,
    schedule: Schedule = DEFAULT_SCHEDULE,
    penalty: float = 0.01,
) -> DataFrame:
    """Predict the probability of at least one sale per listed SKU and validation week."""
    extracts = Extracts.read(spark, input_dir)
    examples = Examples.build(extracts, schedule, Phase.TRAIN, Phase.VALIDATE)
    return challengers.predict_sale_probabilities(examples, penalty)


def cold_start_forecast(
    spark: SparkSession,
    input_dir: str,
    *,
    schedule: Schedule = DEFAULT_SCHEDULE,
    prior_skus: int = 500,
) -> DataFrame:
    """Forecast listed SKUs that have no recent sales, using sibling SKUs and similar goods.

    Returns one row per cold-start SKU and horizon, with the scenario its forecast is based on.
    """
    extracts = Extracts.read(spark, input_dir)
    return cold_start.forecast(extracts, schedule, Phase.PREDICT, prior_skus).drop(
        "actual"
    )


def feature_source_ablation(
    spark: SparkSession, input_dir: str, *, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Refit and validate the linear models without prices, promotions, traffic or season in turn.

    A source is not worth maintaining if removing it does not increase the validation error.
    """
    extracts = Extracts.read(spark, input_dir)
    with cached_examples(extracts, schedule, Phase.TRAIN, Phase.VALIDATE) as examples:
        return materialize(ablation.compute_ablation_errors(examples), "ablation")
