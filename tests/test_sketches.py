"""Tests that sketch estimates match the exact results within their error bounds."""

import numpy as np
import pandas as pd
import pytest
from shelfcast.operators import sketches
from shelfcast.plans import audit


@pytest.fixture(params=["medium_shop", "awkward_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    sales_df = spark.range(0, 200_000, 1, 4).selectExpr(
        "20180101 AS data_date", "if(id % 100 = 0, 'frequent', string(id)) AS goods_id"
    )
    (row,) = sketches.frequent_goods(sales_df, 0.01).collect()
    assert row.goods_id == "frequent"
    np.testing.assert_allclose(row.estimated_rows, 2000, atol=200)
