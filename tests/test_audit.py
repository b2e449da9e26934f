"""Tests for forecast capping and audits against hand-computed results."""

from datetime import date

import pytest

from shelfcast.periods import Weeks
from shelfcast.plans import audit
from tests import shops


def test_every_capped_run_is_archived_and_scored(spark, tiny_shop, tmp_path):
    files = {"submit_A.csv": ["K1,Infinity", "K3,-1"], "submit_B.csv": ["K9,2"]}
    runs_dir = shops.write_files(
        tmp_path, {name: ["sku_id,week1", *files[name]] for name in files}
    )
    weeks = Weeks(date(2017, 12, 25), 1)
    for _ in range(2):
        forecast_path = f"{runs_dir}/submit_B.csv"
        audit.audit_forecast(
            spark, tiny_shop, runs_dir, forecast_file=forecast_path, weeks=weeks
        )
    runs_df = audit.audit_run_archive(spark, tiny_shop, runs_dir, weeks=weeks)
    assert [tuple(row) for row in sorted(runs_df.collect())] == [
        ("A", False, "A", 2, -1, 36),
        pytest.approx(("A", True, "A_capped", 2, 16.501587, (13.501587**2 + 36) / 2)),
        ("B", False, "B", 1, 2, None),
        ("B", True, "B_capped", 1, 2, None),
        ("B", True, "B_capped_2", 1, 2, None),
    ]
