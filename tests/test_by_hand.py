"""Tests for reports and simple forecasts on synthetic rows, against hand-computed results."""

from datetime import date, timedelta
from math import inf, nan, sqrt

import pytest

from shelfcast.functions.dates import to_date_key
from shelfcast.plans import audit, profiles, promotions
from tests import shops


def sale(
    date_key: int | None, units: int | None, sku: str | None = "K1", price: str = "1"
) -> tuple:
    return date_key, "G1", sku, units, price, price


def week_start_key(week_number: int) -> int:
    """Return the date key of the first day of a history week, numbered 1 to 55."""
    return to_date_key(date(2017, 3, 1) + timedelta(weeks=week_number - 1))


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, sales=(), **tables):
        skus = [("K1",), ("K2",)]
        return job(
            spark, shops.write(tmp_path, submit_example=skus, goodsale=sales, **tables)
        )

    return run_job


def test_monthly_profile(run):
    march = [
        sale(20170301, 1),
        sale(20170301, 1),
        sale(20170331, -5, None),
        sale(20170315, None),
    ]
    other_sales = [
        sale(20170228, 9),
        sale(20170431, 9),
        sale(20180331, 4),
        sale(20180401, 9),
    ]
    months = sorted(run(profiles.monthly_sales_profile, march + other_sales).collect())
    assert [row[1:] for row in months] == [
        (3, -1, 8),
        *[(0, None, None)] * 11,
        (1, 4, 0),
    ]


def test_weekly_profile_weights_weeks_equally(run):
    sales = [
        sale(20170301, 1),
        sale(20170307, 3),
        sale(20170308, None),
        sale(20180320, 10),
    ]
    weeks = sorted(
        run(profiles.weekly_sales_profile, [*sales, sale(20180321, 99)]).collect()
    )
    assert [row[1:] for row in weeks] == [
        (2, 2, 2, 6),
        *[(0, None, 2, 6)] * 53,
        (1, 10, 2, 6),
    ]


def test_spike_requires_prior_sales_and_demand_above_threshold(run):
    sales = [
        *(sale(week_start_key(week), 2) for week in range(1, 10)),
        sale(week_start_key(10), 10),
    ]
    sales += [sale(week_start_key(11), 9), sale(week_start_key(20), 50, "K2")]
    assert [
        tuple(row) for row in sorted(run(profiles.demand_spikes, sales).collect())
    ] == [
        ("K1", date(2017, 5, 3), 10, 2, 0),
        ("K1", date(2017, 5, 10), 9, 3, pytest.approx(sqrt(8))),
    ]
