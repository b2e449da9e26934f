"""Test connected components and bucket-based clustering against all-pairs comparison."""

from pathlib import Path
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from shelfcast.llm import linking
from shelfcast.llm.components import connected_components
from shelfcast.llm.scratch import ScratchSpace
from tests.llm.corpora import brute_force_components


def non_root_labels(labels: dict) -> dict:
    return {node: label for node, label in labels.items() if node != label}


def test_connected_components_handles_paths_stars_and_self_loops(spark):
    path = Random(1).sample(range(-100, 100), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7, 7),
        (800, 800),
    ]
    with ScratchSpace() as scratch:
        components = connected_components(
            spark.createDataFrame(edges, "left long, right long"), scratch
        )
        rows, (scratch_file, *_) = (
            components.rows.collect(),
            components.rows.inputFiles(),
        )
    expected = dict.fromkeys(path, -100) | dict.fromkeys([999, *range(500, 600)], 500)
    assert sorted(map(tuple, rows)) == sorted(non_root_labels(expected).items())
    assert not Path(scratch_file.removeprefix("file://")).exists()


def test_hot_bucket_is_tiled_without_losing_edges(spark, nothing_broadcast):
    """The bucket's smallest node matches no other, so the second pass must find every edge."""
    rng = Random(2)
    values = {0: -1000} | {
        node: rng.randrange(12) * 10 + node % 3 for node in range(1, 600)
    }
    members = spark.range(600).selectExpr(
        "5 AS bucket", "id AS node", "0.02F AS weight"
    )
    values_df = spark.createDataFrame(list(values.items()), "node long, value long")
    max_tile_sizes = []

    def verify_pairs(tiles):
        max_tile_sizes.append(
            tiles.groupBy("tile").count().agg(F.max("count")).first()[0]
        )
        return linking.confirm_where(tiles, lambda a, b: F.abs(a.value - b.value) <= 1)

    with ScratchSpace() as scratch:
        components = linking.link_buckets(
            members, lambda _: values_df, verify_pairs, scratch
        )
        actual = dict(components.rows.collect())
    expected = brute_force_components(
        values, lambda a, b: abs(values[a] - values[b]) <= 1
    )
    assert actual == non_root_labels(expected)
    # A tile holds two blocks of about 50 nodes; allow for uneven hash partitioning.
    assert max(max_tile_sizes) <= 150


def test_prunes_members_without_candidates_unless_bucket_is_hot(spark, monkeypatch):
    monkeypatch.setattr(linking, "_BUCKET_NODES", 4)
    buckets = {0: [1, 2, 2, 10], 1: [10, 20], 2: [30, 30], 3: [10, 20, 30, 40, 50]}
    rows = [(bucket, node) for bucket, nodes in buckets.items() for node in nodes]
    members = spark.createDataFrame(rows, "bucket long, node long")
    values_df = spark.range(60).selectExpr("id AS node", "id AS value")

    def is_candidate_pair(left, right):
        return expr(f"abs({left}.value - {right}.value) <= 1")

    with ScratchSpace() as scratch:
        candidates = linking.prune_bucket_members(
            members, values_df, is_candidate_pair, scratch
        ).collect()
    assert sorted(map(tuple, candidates)) == [(0, 1), (0, 2), *rows[-5:]]


def test_tiles_are_split_across_waves_without_losing_edges(spark):
    members = spark.range(81).selectExpr("5 AS bucket", "id AS node", "0.09F AS weight")
    values_df = spark.range(81).selectExpr("id AS node", "(id + 1) div 2 AS value")
    tile_counts = []

    def verify_pairs(tiles):
        tile_counts.append(tiles.select("tile").distinct().count())
        return linking.confirm_where(tiles, lambda a, b: a.value == b.value)

    with ScratchSpace() as scratch:
        components = linking.link_buckets(
            members, lambda _: values_df, verify_pairs, scratch, in_waves=True
        )
        assert dict(components.rows.collect()) == {
            node: node - 1 for node in range(2, 81, 2)
        }
    _, _, first, second = tile_counts
    assert first and second and first + second == 64


def test_deduplicates_buckets_with_identical_members(spark, monkeypatch):
    monkeypatch.setattr(linking, "_MEMBERS_PER_TASK", 4, raising=False)
    rows = [(bucket, node) for bucket in range(30) for node in (1, 2)] + [
        (29, 3),
        (7, 1),
    ]
    members = spark.createDataFrame(rows, "bucket long, node long")
    nodes = spark.range(4).toDF("node")
    with ScratchSpace() as scratch:
        candidates = linking.prune_bucket_members(
            members, nodes, lambda *_: lit(True), scratch
        )
        assert sorted(map(tuple, candidates.collect())) == [
            (0, 1),
            (0, 2),
            (29, 1),
            (29, 2),
            (29, 3),
        ]


def test_bucket_is_evaluated_only_for_rows_in_current_batch(spark, monkeypatch):
    """Only the first batch is read; evaluating a bucket from any other batch raises an error."""
    rows = [(node, node // 2) for node in range(16)] + [(16, 8), (17, 8)]
    members = spark.createDataFrame(rows, "node long, pair long").selectExpr(
        "if(pair % 4 = 0, nullif(pair, 8) + 101, raise_error('too early')) AS bucket",
        "*",
    )
    nodes = spark.range(18).toDF("node")
    batches = []
    original_spread = linking.spread

    def spread_first_batch(df, *keys):
        batches.append(df)
        return original_spread(batches[0], *keys)

    sizes = spark.createDataFrame([], "bucket long, size long")
    monkeypatch.setattr(linking, "_estimated_sizes", lambda _: sizes)
    monkeypatch.setattr(linking, "spread", spread_first_batch)
    with ScratchSpace() as scratch:
        candidates = linking.prune_bucket_members(
            members, nodes, lambda *_: lit(True), scratch, "pair"
        )
        assert sorted(map(tuple, candidates.collect())) == [
            (101, 0),
            (101, 1),
            (105, 8),
            (105, 9),
        ]
