"""Tests for the remaining models, using brute-force references or accuracy on held-out weeks."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F
from shelfcast.models import blend, huber
from shelfcast.plans import audit, experiments, features, profiles
from tests import shops


def huber_objective(x, y, weights) -> float:
    abs_error = np.abs(y - weights[0] - x @ weights[1:])
    return (
        np.where(abs_error <= 1, abs_error**2 / 2, abs_error - 0.5).mean()
        + 1e-4 * weights[1:] @ weights[1:]
    )


def assert_minimizes_huber_loss(model, x, y):
    """Check the model's loss against an iteratively reweighted least squares (IRLS) reference."""
    design = np.column_stack([np.ones(len(y)), x])
    weights = np.zeros(x.shape[1] + 1)
    ridge = np.diag([0] + [2e-4 * len(y)] * x.shape[1])
    for _ in range(500):
        weighted = design.T / np.maximum(np.abs(y - design @ weights), 1)
        weights = np.linalg.solve(weighted @ design + ridge, weighted @ y)
    assert model.n_skus == len(y)
    fitted_weights = np.r_[model.intercept, model.coef]
    assert model.objective == pytest.approx(huber_objective(x, y, fitted_weights))
    assert model.objective <= huber_objective(x, y, weights) * 1.0002


def test_robust_fit_when_nearly_every_row_is_an_outlier(spark):
    rng = np.random.default_rng(2)
    x = rng.uniform(size=(300, 2))
    y = 500 + x @ [200, -80] + 40 * rng.standard_cauchy(300)
    train_df = spark.createDataFrame(
        pd.DataFrame({"horizon": 1, "features": x.tolist(), "y": y})
    )
    assert_minimizes_huber_loss(
        huber.fit_horizons(train_df, 2, "y", 1.0, 1e-4).first(), x, y
    )


def test_cold_start_separates_dormant_from_new_skus_and_flags_promotions(
    spark, tmp_path
):
    input_dir = shops.write(
        tmp_path,
        submit_example=[("K1",), ("K2",)],
        goods_sku_relation=[("K1", "G1"), ("K2", "G2")],
        goodsale=[(20161201, "G1", "K1", 1, "1", "1")],
        goods_promote=[("G2", None, None, "2018-01-01", "2018-12-31")],
    )
    forecast_df = experiments.cold_start_forecast(spark, input_dir).select(
        "sku_id", "situation", "on_offer"
    )
    assert set(forecast_df.collect()) == {
        ("K1", "dormant_goods", False),
        ("K2", "new_goods", True),
    }


def test_blend_of_1001_runs_is_optimal(spark, tmp_path):
    forecasts = np.random.default_rng(1).gamma(2, 2, (1001, 4, 5))
    forecasts[::3, 0] = 0
    skus = [f"K{n}" for n in range(4)]
    actuals = np.zeros((4, 5))
    actuals[:, 0] = 3
    input_dir = shops.write(
        tmp_path,
        submit_example=[(sku,) for sku in skus],
        goodsale=[(20180208, "G1", sku, 3, "1", "1") for sku in skus],
        saved_forecasts=[
            (f"{run:04}", sku, *weekly_forecasts)
            for run, rows in enumerate(forecasts.tolist())
            for sku, weekly_forecasts in zip(skus, rows)
            if any(weekly_forecasts)
        ],
    )
    result_pdf = (
        audit.blend_forecasts(spark, input_dir).toPandas().sort_values("run_id")
    )
    errors = (forecasts - actuals).reshape(1001, -1)
    blend_errors = result_pdf.weight.to_numpy() @ errors
    np.testing.assert_allclose(result_pdf.run_mse, (errors**2).mean(axis=1))
    np.testing.assert_allclose(result_pdf.blend_mse, (blend_errors**2).mean())
    assert result_pdf.weight.min() >= 0 and result_pdf.weight.sum() == pytest.approx(1)
    # Optimality condition: shifting weight toward any single run cannot reduce the error.
    assert (errors @ blend_errors).min() >= (1 - 1e-6) * blend_errors @ blend_errors


def min_blend_error(errors: np.ndarray) -> float:
    """Find the minimum blend MSE by trying every subset of runs that could have positive weights."""
    min_mse = np.inf
    for subset_size in range(1, errors.shape[1] + 1):
        for first, *others in combinations(range(errors.shape[1]), subset_size):
            directions = errors[:, others] - errors[:, [first]]
            weights = np.linalg.lstsq(directions, -errors[:, first])[0]
            if (weights >= 0).all() and weights.sum() <= 1:
                min_mse = min(
                    min_mse, np.mean((errors[:, first] + directions @ weights) ** 2)
                )
    return min_mse


@settings(max_examples=300, deadline=None)
@given(
    arrays(
        int,
        st.tuples(st.integers(1, 6), st.integers(1, 5)),
        elements=st.integers(-9, 9),
    )
)
def test_blend_weights_minimize_mse(errors):
    weights = blend.simplex_weights(errors.T @ errors / len(errors))
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert np.mean((errors @ weights) ** 2) == pytest.approx(
        min_blend_error(errors), abs=1e-9
    )


@pytest.mark.parametrize("shapes", [1, 3, 5])
def test_assigns_one_cluster_per_shape_when_shapes_are_few(spark, tmp_path, shapes):
    sales = [
        (20170301 + 100 * (n % shapes), f"G{n}", "K", n + 1, "1", "1")
        for n in range(10)
    ]
    clusters_df = profiles.demand_shape_clusters(
        spark, shops.write(tmp_path, goodsale=sales)
    )
    assert {row.cluster_id for row in clusters_df.collect()} == set(range(shapes))
    assert clusters_df.agg(F.max("centre_distance")).first()[0] == 0
