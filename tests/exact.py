"""Independent reference models, fitted with NumPy on examples built by DuckDB."""

from __future__ import annotations

import numpy as np
import pandas as pd

HORIZONS = range(1, 6)

_EXAMPLES = """
WITH anchors AS ${schedule_anchors}
SELECT e.*, coalesce(category_id, -1) AS category
FROM ${examples} AS e
LEFT JOIN goods_sku_relation USING (sku_id) LEFT JOIN goodsinfo USING (goods_id)
"""


def feature_matrix(df: pd.DataFrame) -> np.ndarray:
    return df.filter(like="_window_size_").to_numpy()


def fit_predict(
    train_df: pd.DataFrame, test_df: pd.DataFrame, penalty: float = 0.0
) -> np.ndarray:
    """Fit a least-squares or ridge model on ``train_df`` and predict on ``test_df``."""
    x = feature_matrix(train_df)
    y = train_df.label_units.to_numpy()
    centred = x - x.mean(axis=0)
    if penalty:
        gram = centred.T @ centred + len(y) * penalty * np.eye(x.shape[1])
        coef = np.linalg.solve(gram, centred.T @ y)
    else:
        coef = np.linalg.lstsq(centred, y - y.mean())[0]
    return y.mean() + (feature_matrix(test_df) - x.mean(axis=0)) @ coef


def mse(forecast, actual) -> float:
    return float(np.mean((np.asarray(forecast) - np.asarray(actual)) ** 2))
