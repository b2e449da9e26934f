"""Tests that models and sketches return zeros or empty reports when the fact tables are empty."""

import pytest

from shelfcast.plans import audit, experiments, profiles
from shelfcast.schedule import Schedule


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (experiments.robust_horizon_models, "objective"),
        (experiments.nonlinear_forecast, "forecast"),
        (experiments.sale_probability, "sale_chance"),
        (experiments.cold_start_forecast, "forecast"),
    ],
)
def test_models_return_zeros_for_empty_fact_tables(spark, new_shop, job, column):
    result_df = job(spark, new_shop, schedule=Schedule(horizons=2, window_weeks=(4,)))
    assert {row[column] for row in result_df.collect()} == {0}


@pytest.mark.parametrize(
    "job",
    [
        audit.blend_forecasts,
        audit.approx_forecast_error_bands,
        profiles.approx_sales_quantiles,
        profiles.approx_top_goods,
        profiles.demand_shape_clusters,
    ],
)
def test_reports_return_no_rows_for_empty_fact_tables(spark, new_shop, job):
    assert job(spark, new_shop).collect() == []
