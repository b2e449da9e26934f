"""Ridge regression: a regularisation path per horizon, or one model per horizon and category."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, log10

from shelfcast.functions.literals import create_small_df
from shelfcast.models import least_squares, linear, matrices
from shelfcast.operators.accuracy import squared_error
from shelfcast.operators.examples import LABEL, Examples
from shelfcast.schedule import Phase

_CATEGORY_KEYS = ("horizon", "category_id")
_COMPARISON_COLUMNS = "horizon int, penalty_exponent int, train_mse double, validation_mse double, is_best boolean"


def fit_regularisation_path(examples: Examples, exponents: Sequence[int]) -> DataFrame:
    """Fit one model per horizon and penalty ``10 ** penalty_exponent`` in a single pass."""
    penalties = [10.0**exponent for exponent in set(exponents)]
    models = least_squares.fit(examples.of(Phase.TRAIN), ["horizon"], LABEL, penalties)
    return models.withColumn("penalty_exponent", F.round(log10("penalty")).cast("int"))


def _sum_squared_errors(
    paths: dict[int, pd.DataFrame], key: tuple, rows: np.ndarray
) -> np.ndarray:
    """Return the row count followed by the sum of squared errors of each model for the horizon."""
    models = paths[key[0]]
    predictions = rows[:, :-1] @ np.stack(models.coef).T + models.intercept.to_numpy()
    return np.r_[
        len(rows), ((np.maximum(predictions, 0) - rows[:, -1:]) ** 2).sum(axis=0)
    ]


def compare_penalties(examples: Examples, models: DataFrame) -> DataFrame:
    """Return the training and validation MSE of each :func:`fit_regularisation_path` model.

    ``is_best`` flags the lowest validation MSE per horizon; ties go to the strongest penalty.
    There is only one model per horizon and penalty, so they are sent in the task closure, and one
    matrix product scores a row under all penalties without duplicating it.
    """
    sorted_models = models.toPandas().sort_values("penalty_exponent", ascending=False)
    paths = dict(list(sorted_models.groupby("horizon")))
    validation_df = examples.of(Phase.VALIDATE).select("horizon", "features", LABEL)
    results = []
    for (horizon,), sums in matrices.totals(
        validation_df, ["horizon"], partial(_sum_squared_errors, paths)
    ).items():
        path = paths[horizon]
        validation_mse = sums[1:] / sums[0]
        is_best = np.arange(len(validation_mse)) == validation_mse.argmin()
        results += zip(
            path.horizon, path.penalty_exponent, path.train_mse, validation_mse, is_best
        )
    return create_small_df(models.sparkSession, results, _COMPARISON_COLUMNS)


def fit_category_models(examples: Examples, penalty: float) -> DataFrame:
    """Fit one model per horizon and category. ``examples`` must have a ``category_id`` column."""
    return least_squares.fit(examples.of(Phase.TRAIN), _CATEGORY_KEYS, LABEL, [penalty])


def validate_category_models(examples: Examples, models: DataFrame) -> DataFrame:
    """Compute unit totals and MSE for each :func:`fit_category_models` model on its own SKUs."""
    validation_df = examples.of(Phase.VALIDATE).withColumnRenamed(LABEL, "actual")
    return (
        linear.predict(
            validation_df, models, len(examples.feature_names), _CATEGORY_KEYS
        )
        .groupBy(*_CATEGORY_KEYS)
        .agg(
            count("*").alias("n_skus"),
            F.sum("actual").alias("actual_units"),
            F.sum("forecast").alias("forecast_units"),
            avg(squared_error()).alias("validation_mse"),
        )
    )
