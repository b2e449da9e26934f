"""Feature ablation for the linear models: refit without each source to measure its contribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    inline,
    lit,
    sqrt,
    struct,
    transform,
    try_divide,
    zip_with,
)

from shelfcast.functions.literals import literal_array
from shelfcast.models import least_squares, linear
from shelfcast.operators.examples import LABEL, Examples
from shelfcast.operators.features import BLOCK_FEATURES
from shelfcast.schedule import Phase
from shelfcast.sources.workspace import materialize

_KEYS = ["horizon", "left_out"]


def _feature_range(first: str, last: str) -> tuple[str, ...]:
    return BLOCK_FEATURES[BLOCK_FEATURES.index(first) : BLOCK_FEATURES.index(last) + 1]


_FEATURES_BY_SOURCE = {
    "none": (),
    "prices": _feature_range("goods_price_mean", "sku_discount"),
    "promotions": _feature_range("promote_price_mean", "promote_discount_mean"),
    "traffic": _feature_range("goods_click", "goods_num_per_uv"),
    "season": _feature_range("season_0", "season_4"),
}


def _build_ablation_variants(examples: Examples, phase: Phase) -> DataFrame:
    """Replicate each row per source, zeroing that source's features and L2-normalising the rest."""
    n_blocks = len(examples.feature_names) // len(BLOCK_FEATURES)
    variants = (
        struct(
            lit(source).alias("left_out"),
            lit(n_blocks * (len(BLOCK_FEATURES) - len(excluded))).alias("n_features"),
            literal_array(
                int(name not in excluded) for name in BLOCK_FEATURES * n_blocks
            ).alias("mask"),
        )
        for source, excluded in _FEATURES_BY_SOURCE.items()
    )
    variants_df = examples.of(phase).select("*", inline(array(*variants)))
    masked = zip_with("features", "mask", lambda x, mask: x * mask)
    l2_norm = sqrt(aggregate("features", lit(0.0), lambda acc, x: acc + x * x))
    # Bind the scale to a lambda variable so the norm is computed once per row, not per feature.
    scaled = transform(
        array(coalesce(try_divide(lit(1), l2_norm), lit(0.0))),
        lambda scale: transform("features", lambda x: x * scale),
    )
    return (
        variants_df.withColumn("features", masked)
        .withColumn("features", scaled[0])
        .drop("mask")
    )


def compute_ablation_errors(examples: Examples) -> DataFrame:
    """Fit all ablation variants in a single pass and compute their errors.

    Returns ``horizon, left_out, n_features, train_mse, validation_mse``.
    """
    train_df = _build_ablation_variants(examples, Phase.TRAIN)
    models = materialize(least_squares.fit(train_df, _KEYS, LABEL), "models")
    validation_df = _build_ablation_variants(examples, Phase.VALIDATE)
    return (
        linear.predict(validation_df, models, len(examples.feature_names), _KEYS)
        .groupBy(*_KEYS, "n_features", "train_mse")
        .agg(avg(F.pow(col("forecast") - col(LABEL), 2)).alias("validation_mse"))
    )
