"""Tests for threshold boundaries and tie-breaking."""

from shelfcast.functions.dates import to_date_key
from shelfcast.plans import profiles, promotions
from tests import shops


def test_abc_breaks_revenue_ties_by_id_and_ends_class_at_share_threshold(
    spark, tmp_path
):
    sales = [(None, "G", f"K{n:02d}", 1, "0.07", None) for n in range(20)]
    ranked = sorted(
        profiles.abc_classes(spark, shops.write(tmp_path, goodsale=sales)).collect()
    )
    assert [row.revenue_rank for row in ranked] == list(range(1, 21))
    assert "".join(row.abc_class for row in ranked) == "A" * 16 + "BBB" + "C"
