"""Tests for physical plan properties that determine whether jobs scale to large, skewed data."""

import re
from datetime import datetime
from decimal import Decimal
from random import Random
from unittest import mock

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from shelfcast.operators import updates
from shelfcast.operators.examples import Examples, cached_examples
from shelfcast.plans import (
    audit,
    experiments,
    features,
    maintenance,
    profiles,
    promotions,
    steps,
)
from shelfcast.schedule import Phase, Schedule
from shelfcast.sources import workspace
from shelfcast.sources.extracts import Extracts, read_tables
from shelfcast.sources.raw_lines import SALES_FILES, read_lines
from shelfcast.sources.schemas import SALES, SALES_UPDATES
from shelfcast.sources.workspace import cached, materialize
from tests import shops

ONE_WINDOW = Schedule(lead_days=7, horizons=1, window_weeks=(5,))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, or the final adaptive plan if ``df`` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rsplit("\n+- == Initial Plan")[0]
    )


def find_table_scans(df: DataFrame, table_name: str) -> list[str]:
    return re.findall(rf"FileScan .*/{table_name}\.parquet.*", get_physical_plan(df))


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": 5000})


def test_more_anchors_and_windows_add_no_scans_or_shuffles(spark, tiny_shop, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    single_window_plan, multi_window_plan = (
        get_physical_plan(features.training_set(spark, tiny_shop, schedule=schedule))
        for schedule in (Schedule(horizons=1, window_weeks=(5,)), Schedule(horizons=20))
    )
    for operator in ("FileScan", "Exchange"):
        assert multi_window_plan.count(operator) == single_window_plan.count(operator)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|Window", multi_window_plan)


def test_features_and_labels_each_scan_sales_once(spark, tiny_shop, monkeypatch):
    captured_dfs = []

    def materialize_spy(df: DataFrame, label: str) -> DataFrame:
        captured_dfs.append(df)
        return materialize(df, label)

    monkeypatch.setattr("shelfcast.operators.features.materialize", materialize_spy)
    for job, expected_scans in ((features.sku_features, 1), (features.training_set, 2)):
        captured_dfs.append(job(spark, tiny_shop))
        assert (
            sum(len(find_table_scans(df, "goodsale")) for df in captured_dfs)
            == expected_scans
        )
        captured_dfs.clear()


def test_refresh_scans_only_updated_weeks(spark, tmp_path):
    date_keys = (20170501, 20171206, 20171219, 99991231)
    received_at = datetime(2018, 1, 1)
    deletes = [
        (key, received_at, "delete", key, None, "K1", None, None, None)
        for key in date_keys
    ]
    input_dir = shops.write(
        tmp_path, **{**shops.TINY_TABLES, "goodsale_updates": deletes}
    )
    (scan,) = find_table_scans(
        maintenance.refresh_weekly_units(spark, input_dir), "goodsale"
    )
    bounds = re.findall(r"ThanOrEqual\(data_date,(\d+)", scan)
    week_bounds = [
        "20170426",
        "20170502",
        "20171206",
        "20171219",
        "99991229",
        "99991231",
    ]
    valid_date_bounds = ["10000101", "99991231"]
    assert bounds == week_bounds + valid_date_bounds


def test_header_detection_uses_no_python_udfs(spark, tmp_path):
    lines_df = read_lines(
        spark, shops.write_files(tmp_path, shops.SALES_FILES), SALES_FILES
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(lines_df))


def test_worst_forecast_skus_applies_group_limit_before_shuffle(spark, awkward_shop):
    plan = get_physical_plan(audit.worst_forecast_skus(spark, awkward_shop))
    assert re.search("WindowGroupLimit .*Partial", plan)


def test_revenue_ranks_are_independent_of_range_partition_count(
    spark, small_shop, configure
):
    single_partition_rows = sorted(profiles.abc_classes(spark, small_shop).collect())
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    result_df = profiles.abc_classes(spark, small_shop)
    assert len(result_df.inputFiles()) == 8
    assert sorted(result_df.collect()) == single_partition_rows


@pytest.fixture(scope="module")
def skewed_shop(tmp_path_factory) -> str:
    """Write skewed data: one goods_id has a third of the SKUs, one SKU-day a third of the sales."""
    input_dir = tmp_path_factory.mktemp("skewed")
    goods_ids = [f"G{n}" for n in range(300)]
    relation = [(f"K{n}", goods_ids[n % 299 if n % 3 else 0]) for n in range(6000)]
    received_at = datetime(2018, 1, 1)
    shops.write(
        input_dir,
        submit_example=[(sku,) for sku, _ in relation],
        goodsinfo=[(goods_id, 1, 1, "") for goods_id in goods_ids],
        goods_promote=[
            (goods_id, None, Decimal(1), "2017-12-20", "2017-12-21")
            for goods_id in goods_ids
        ],
        goodsale_updates=[
            (1, received_at, "delete", 20171220, None, "K1", None, None, None)
        ],
    )
    rng = Random(3)
    for part in range(8):
        relation_rows = relation[part::8]
        sale_keys = relation_rows + [relation[0]] * (len(relation_rows) // 2)
        shops.add_part(input_dir, "goods_sku_relation", relation_rows)
        sales = [(sku, goods_id, rng.randrange(10**9)) for sku, goods_id in sale_keys]
        shops.add_part(
            input_dir, "goodsale", [(20171220, g, k, n, "1", "1") for k, g, n in sales]
        )
        shops.add_part(
            input_dir, "goodsdaily", [(20171220, g, n, n, n, n) for _, g, n in sales]
        )
    return str(input_dir)


def settled_ledger(spark, shop: str) -> DataFrame:
    sales_df, updates_df = read_tables(spark, shop, SALES, SALES_UPDATES)
    return updates.settle(updates.init_ledger(sales_df).unionByName(updates_df))


def first_features(spark, shop: str) -> DataFrame:
    return features.training_set(spark, shop, schedule=Schedule(horizons=1))


@pytest.mark.parametrize(
    "job",
    [
        first_features,
        settled_ledger,
        steps.semi_join_sku,
        steps.semi_join_goods,
        steps.enrich_by_goods,
        profiles.sku_share_of_goods,
        profiles.demand_rollup,
        promotions.sales_under_promotion,
    ],
)
def test_skewed_partitions_are_split_when_broadcast_is_disabled(
    spark, skewed_shop, configure, job
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.files.minPartitionNum": 16,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 3,
        }
    )
    result_df = job(spark, skewed_shop)
    result_df.collect()
    assert "skew=true" in get_physical_plan(result_df)


@pytest.mark.parametrize(("gigabytes", "partitions"), [(0, 1), (2, 8), (10, 20)])
def test_cached_partition_count_scales_with_size_hint(spark, gigabytes, partitions):
    with cached(
        spark.range(100).selectExpr("id % 50").distinct(), gigabytes << 30
    ) as cached_df:
        assert cached_df.count() == 50
        assert cached_df.rdd.getNumPartitions() == partitions


def test_backfilled_features_are_written_without_a_shuffle(
    spark, tiny_shop, monkeypatch
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    features.feature_backfill(spark, tiny_shop, anchors=ONE_WINDOW.anchors(Phase.TRAIN))
    assert "Exchange" not in plans[-1].split("Aggregate")[0]


def test_categories_are_joined_before_features(spark, tiny_shop, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    df_cls = type(spark.range(0))
    with (
        mock.patch.object(
            df_cls, "persist", autospec=True, side_effect=InterruptedError
        ) as persist,
        pytest.raises(InterruptedError),
    ):
        experiments.category_models(spark, tiny_shop, schedule=ONE_WINDOW)
    (persisted_df,) = persist.call_args.args
    assert "category_id" in persisted_df.columns
    assert (
        re.search(r"Join \[([^]]*)", get_physical_plan(persisted_df))[1].count("anchor")
        == 1
    )


def test_example_partition_count_scales_with_feature_vector_size(
    spark, new_shop, monkeypatch
):
    monkeypatch.setattr(workspace, "_CACHED_BYTES_PER_TASK", 26)
    with cached_examples(
        Extracts.read(spark, new_shop), ONE_WINDOW, Phase.TRAIN
    ) as examples:
        assert examples.rows.count() == 2
        assert examples.rows.rdd.getNumPartitions() == 16
