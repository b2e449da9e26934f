"""Tests for features and labels, covering hand-computed results and general invariants."""

from dataclasses import replace

import numpy as np
import pytest

from shelfcast.jobs import JOBS
from shelfcast.operators.examples import Examples, build_labels
from shelfcast.plans import features
from tests import shops

# Expected features for K1 to K5 in tiny_shop over the five-week window before 2018-01-01.
TINY_EXPECTED_FEATURES = {
    "goods_num_mean": [2, 2, 5, 0, 1],
    "goods_price_mean": [12, 30, 1200.5, 0, 8],
    "orginal_shop_price_mean": [20, 30, 2401, 0, 0],
    "sku_discount": [0.59997, 0.999967, 0.5, 0, 8000],
    "sku_num": [6, 2, 5, 0, 1],
    "goods_num": [8, 8, 5, 0, 1],
    "sku_sale_percent_in_goods": [0.75, 0.25, 1, 0, 1],
    "promote_price_mean": [14, 14, 0, 0, 0],
    "promote_discount_mean": [0.699965, 0.699965, 0, 0, 0],
    "goods_click": [60, 60, 8, 0, 0],
    "cart_click": [30, 30, 0, 0, 0],
    "favorites_click": [10, 10, 0, 0, 0],
    "sales_uv": [4, 4, 0, 0, 0],
    "total_click": [100, 100, 8, 0, 0],
    "goods_click_percent": [0.6, 0.6, 1, 0, 0],
    "goods_cart_click_percent": [0.3, 0.3, 0, 0, 0],
    "goods_fav_click_percent": [0.1, 0.1, 0, 0, 0],
    "goods_click_per_uv": [15, 15, 0, 0, 0],
    "goods_cart_click_per_uv": [7.5, 7.5, 0, 0, 0],
    "goods_fav_click_per_uv": [2.5, 2.5, 0, 0, 0],
    "goods_num_per_uv": [2, 2, 0, 0, 0],
    "season_0": [0, 0, 0, 0, 0],
    "season_1": [1, 1, 0, 0, 0],
    "season_2": [0, 0, 0, 0, 0],
    "season_3": [0, 0, 0, 0, 0],
    "season_4": [0, 0, 1, 0, 0],
}


def test_sku_features_match_expected_values(spark, tiny_shop):
    pdf = (
        features.sku_features(spark, tiny_shop)
        .toPandas()
        .set_index("sku_id")
        .sort_index()
    )
    assert list(pdf.columns) == list(TINY_EXPECTED_FEATURES)
    np.testing.assert_allclose(pdf.T, list(TINY_EXPECTED_FEATURES.values()), atol=1e-6)


def test_sku_can_map_to_different_goods_id_per_window(spark, tmp_path):
    input_dir = shops.write(
        tmp_path,
        submit_example=[("K1",)],
        goodsale=[
            (20171230, None, "K1", 1, "1", "1"),
            (20171125, "G3", "K1", 2, "1", "1"),
            (20171118, "G1", "K1", 4, "1", "1"),
            (20171111, "G2", "K1", 8, "1", "1"),
            (20171230, "G1", "unlisted", 16, "1", "1"),
            (20171230, "G1", None, 32, "1", "1"),
        ],
    )
    (row,) = (
        features.multi_window_features(spark, input_dir)
        .where("anchor = '2018-01-01'")
        .collect()
    )
    assert [row[f"sku_num_window_size_{weeks}"] for weeks in (5, 6, 7, 8)] == [
        1,
        3,
        7,
        15,
    ]
    assert [row[f"goods_num_window_size_{weeks}"] for weeks in (5, 6, 7, 8)] == [
        0,
        2,
        20,
        20,
    ]


def test_feature_vectors_have_unit_or_zero_norm(spark, awkward_shop):
    pdf = (
        features.training_set(spark, awkward_shop).toPandas().filter(like="window_size")
    )
    assert pdf.shape[1] == 104
    assert set(np.linalg.norm(pdf, axis=1).round(12)) == {0, 1}


def test_features_do_not_require_relation_table(spark, tiny_shop, tmp_path):
    for table in (
        "submit_example",
        "goodsale",
        "goodsdaily",
        "goods_promote",
        "goodsinfo",
    ):
        (tmp_path / f"{table}.parquet").symlink_to(f"{tiny_shop}/{table}.parquet")
    for job_name in ("sku_features", "feature_backfill", "feature_coverage"):
        assert not JOBS[job_name](spark, str(tmp_path)).isEmpty()
