"""Prediction intervals for point forecasts.

Errors grow with the forecast and are skewed, so one margin for all SKUs would be too wide for slow
sellers and too narrow for fast ones. Forecasts are instead bucketed into quantile bands. Each
interval uses the historical quantiles of ``actual / (forecast + 1)`` in its band, scaled by
``forecast + 1``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, percentile_approx

from shelfcast.functions.numbers import not_negative

_NUM_BANDS = 20


def _forecast_band(boundaries: list[float]) -> Column:
    return sum(
        ((col("forecast") >= boundary).cast("int") for boundary in boundaries), lit(0)
    )


def with_prediction_interval(
    cells: DataFrame, history: DataFrame, coverage: float
) -> DataFrame:
    """Add ``lower`` and ``upper`` bounds on units sold, targeting the given ``coverage``.

    ``history`` holds earlier cells with their ``forecast`` and ``actual``, and is read twice.
    """
    if not 0 < coverage < 1:
        raise ValueError(f"the coverage must lie between 0 and 1, got {coverage}")
    probabilities = [band / _NUM_BANDS for band in range(_NUM_BANDS)]
    # Every boundary is a historical forecast above the minimum, so no band is empty.
    boundaries = sorted(set(history.approxQuantile("forecast", probabilities, 0.001)))[
        1:
    ]
    scale = col("forecast") + 1
    ratio = not_negative(col("actual")) / scale
    tail_prob = (1 - coverage) / 2
    intervals = history.groupBy(_forecast_band(boundaries).alias("band")).agg(
        percentile_approx(ratio, tail_prob).alias("lower"),
        percentile_approx(ratio, 1 - tail_prob).alias("upper"),
    )
    # Safe to broadcast: there is at most one interval per band.
    banded = cells.withColumn("band", _forecast_band(boundaries)).join(
        broadcast(intervals), "band", "left"
    )
    bounds = {
        name: F.round(col(name) * scale).try_cast("long") for name in ("lower", "upper")
    }
    return banded.withColumns(bounds).drop("band")
