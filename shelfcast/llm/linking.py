"""Cluster bucketed candidates into verified components without enumerating each bucket's pairs.

The result matches an all-pairs comparison within every bucket, but is computed in two passes:

1. Compare each member with the smallest node in its bucket. This takes linear time and merges
   nearly all of a duplicate cluster, regardless of its size.
2. In buckets that still span several components, compare members outside the largest component
   with all others. Members of the same component are never compared again.

Both passes split the work into *tiles*, each pairing a bounded block of *probes* with a block of
targets. A hot bucket is therefore distributed over many tasks, with no cap on its size.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfcast.llm.components import connected_components, with_component
from shelfcast.llm.scratch import MaterializedTable, ScratchSpace, skew_safe_join

BLOCK_NODES = 128
BLOCK_BYTES = 4 << 20

_MAX_UNSCREENED_BLOCKS = 4
_BUCKET_PARTS = 4
_BUCKET_NODES = 50_000
_HOT_BUCKET_SAMPLE_SIZE = 100
_MEMBERS_PER_TASK = 500_000
_STAR_WAVES = 2
_MIN_TILES_PER_WAVE = 32


def node_weight(payload_bytes: Column) -> Column:
    """Return a node's ``weight``, the fraction of a block that it occupies."""
    block_fraction = greatest(payload_bytes / BLOCK_BYTES, lit(1 / BLOCK_NODES))
    return least(block_fraction, lit(1)).cast("float").alias("weight")


def with_canonical_node(documents: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Add a canonical ``node`` column holding the smallest ``doc_id`` with the same ``digest``.

    Null digests never match each other, and rows with a null ID get a null node.
    """
    digest_groups = documents.dropna(subset=["doc_id", "digest"]).groupBy("digest")
    duplicates = digest_groups.agg(
        F.min("doc_id").alias("first"), count("*").alias("size")
    )
    duplicates = scratch.save(duplicates.filter(col("size") > 1).drop("size"), "copies")
    joined = skew_safe_join(
        documents, duplicates.rows, "digest", "left", at_most=duplicates.count
    )
    return joined.withColumn(
        "node", when(isnotnull("doc_id"), coalesce("first", "doc_id"))
    )


def prune_bucket_members(
    members: DataFrame,
    sketches: DataFrame,
    may_match: Callable[[str, str], Column],
    scratch: ScratchSpace,
    batch_column: str = "bucket",
) -> DataFrame:
    """Return the distinct ``bucket, node`` rows of ``members``, pruning accidental collisions.

    ``sketches`` holds a few summary values for each ``node`` that can be linked. ``may_match``
    takes the aliases of two sketches and must be true for every actual match. Each bucket is
    filtered within its partition, so rejected pairs are never written to disk. Buckets too large
    for one task are passed through unpruned, to be split into tiles later. Near duplicates share
    many buckets, so buckets with identical members are deduplicated, keeping the smallest key.

    ``members`` is processed in a few batches and scanned once per batch. ``batch_column`` selects
    the batch and may be any numeric column that is constant within a bucket. If it is cheaper to
    compute than the bucket key, that key is only computed for its own batch. Rows with a null
    bucket or node are ignored.
    """
    members = members.select("bucket", "node", col(batch_column).alias("lot")).filter(
        "node IS NOT NULL"
    )
    bucket_sizes = scratch.save(_estimated_sizes(members), "bucket-sizes").rows
    is_hot = col("size") > _BUCKET_NODES
    results = []
    n_members, n_hot = bucket_sizes.agg(F.sum("size"), count_if(is_hot)).first()
    if n_hot:
        hot_buckets = bucket_sizes.filter(is_hot).select("bucket")
        results.append(
            skew_safe_join(
                members.drop("lot"), hot_buckets, "bucket", "semi", at_most=n_hot
            ).distinct()
        )
        members = skew_safe_join(members, hot_buckets, "bucket", "anti", at_most=n_hot)

    candidates = _find_multi_node_buckets(members, n_members or 0, scratch)
    n_batches = candidates.count // max(sketches.count(), _MEMBERS_PER_TASK) + 1
    for batch_id in range(n_batches):
        batch = candidates.rows.filter(
            pmod(xxhash64("bucket"), lit(n_batches)) == batch_id
        )
        partitioned = spread(batch.join(sketches.hint("merge"), "node"), "bucket")
        matched = _filter_matched_nodes(partitioned, may_match("one", "other"), "merge")
        results.append(scratch.save(matched, "likely-members").rows)
    return reduce(lambda acc, df: acc.unionByName(df), results)


def _estimated_sizes(members: DataFrame) -> DataFrame:
    """Estimate ``bucket, size`` from a node sample. This affects performance, never the matches."""
    sample_step = max(_BUCKET_NODES // _HOT_BUCKET_SAMPLE_SIZE, 1)
    sample = members.filter(pmod(xxhash64("node"), lit(sample_step)) == 0).filter(
        "bucket IS NOT NULL"
    )
    return sample.groupBy("bucket").agg((count("*") * sample_step).alias("size"))


def _find_multi_node_buckets(
    members: DataFrame, n_members: int, scratch: ScratchSpace
) -> MaterializedTable:
    """Return ``bucket, node`` for multi-node buckets, keeping one bucket per distinct node set.

    The input must not contain hot buckets. Most buckets are singletons, so a self semi-join is much
    cheaper than counting every bucket. Buckets are processed in batches so that only one batch's
    shuffle files are on disk at a time.
    """
    n_tasks = n_members // (_BUCKET_PARTS * _MEMBERS_PER_TASK) + 1
    results = []
    node_set_hash = bit_xor(xxhash64("node")).over(Window.partitionBy("bucket"))
    with ScratchSpace() as batch_scratch:
        for batch_id in range(_BUCKET_PARTS):
            batch = members.filter(pmod("lot", lit(_BUCKET_PARTS)) == batch_id)
            batch = batch.drop("lot").filter("bucket IS NOT NULL")
            matched = _filter_matched_nodes(
                spread(batch, "bucket", n_tasks), lit(True), "shuffle_hash"
            )
            matched = matched.distinct().withColumn("company", node_set_hash)
            results.append(batch_scratch.save(matched, "sharing-members").rows)
        grouped = reduce(lambda acc, df: acc.union(df), results).groupBy(
            "company", "node"
        )
        return scratch.save(
            grouped.agg(F.min("bucket").alias("bucket"))["bucket", "node"], "shared"
        )


def _filter_matched_nodes(
    rows: DataFrame, condition: Column, join_hint: str
) -> DataFrame:
    """Keep nodes that satisfy ``condition`` with at least one other node in the same bucket.

    ``rows`` must be partitioned by :func:`spread`. The join sides are aliased ``one`` and ``other``.
    """
    # The explode stops Spark from pushing the join below the shuffle, which both sides should reuse.
    left = rows.withColumn("node", explode(array("node"))).alias("one")
    is_bucket_pair = expr("one.bucket = other.bucket AND one.node != other.node")
    matched = left.join(
        rows.alias("other").hint(join_hint), is_bucket_pair & condition, "semi"
    )
    return matched.select("bucket", "node")


def link_buckets(
    members: DataFrame,
    load_payloads: Callable[[MaterializedTable], DataFrame],
    verify_pairs: Callable[[DataFrame], DataFrame],
    scratch: ScratchSpace,
    find_prunable: Callable[[DataFrame], DataFrame] | None = None,
    *,
    in_waves: bool = False,
) -> MaterializedTable:
    """Return the :func:`connected_components` of the verified matches within buckets.

    ``members`` has columns ``bucket, node, weight``. ``load_payloads`` receives the nodes that
    share a bucket and returns the columns needed to compare each ``node``. ``verify_pairs``
    receives those columns plus ``tile, component, probe, inside``, and returns edges between
    components as ``left, right``. It must compare each probe with the tile's targets (non-probes)
    from other components, except targets that are not ``inside`` and have a smaller node ID,
    because those pairs also occur in reverse order.

    If the second pass would have many probe blocks, ``find_prunable`` is first called with the
    loaded nodes and their ``component``. It returns the nodes that provably cannot match any other
    component.

    Payloads are replicated across tiles. For large payloads, set ``in_waves`` to run both passes in
    sequential batches, so that only a few copies are on disk at a time.
    """
    bucket_sizes = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("size")
    )
    shared_buckets = scratch.save(bucket_sizes.filter(col("size") > 1), "buckets")
    shared_members = skew_safe_join(
        members, shared_buckets.rows, "bucket", "inner", at_most=shared_buckets.count
    )
    shared_members = scratch.save(shared_members, "candidates")
    payloads = scratch.save(
        load_payloads(
            scratch.save(shared_members.rows.select("node").distinct(), "ids")
        ),
        "load",
    )

    def find_edges(candidates: MaterializedTable, n_waves: int) -> DataFrame:
        if n_waves == 1:
            return verify_pairs(
                _build_tiles(candidates).join(payloads.rows.hint("merge"), "node")
            )
        tiles = scratch.save(_build_tiles(candidates), "tiles").rows
        results = []
        for wave in range(n_waves):
            wave_tiles = tiles.filter(pmod("tile", lit(n_waves)) == wave)
            nodes = wave_tiles.select("node").distinct()
            wave_payloads = skew_safe_join(
                payloads.rows, nodes, "node", "semi", at_most=candidates.count
            )
            edges = verify_pairs(wave_tiles.join(wave_payloads.hint("merge"), "node"))
            results.append(scratch.save(edges, "links").rows)
        return reduce(lambda acc, df: acc.unionByName(df), results)

    star_candidates = scratch.save(_build_star_candidates(shared_members.rows), "stars")
    components = connected_components(
        find_edges(star_candidates, _STAR_WAVES if in_waves else 1), scratch
    )
    unresolved = scratch.save(
        _build_cross_component_candidates(shared_members, components), "undecided"
    )
    if find_prunable and unresolved.count:
        unresolved = _screen_candidates(
            unresolved,
            lambda nodes: find_prunable(nodes.join(payloads.rows, "node")),
            scratch,
        )
    if not unresolved.count:
        return components
    known_edges = components.rows.toDF("left", "right")
    edges = find_edges(unresolved, _count_waves(unresolved) if in_waves else 1)
    return connected_components(known_edges.unionByName(edges), scratch)


def _count_waves(candidates: MaterializedTable) -> int:
    """Return the highest replication factor of any ``home``, capped so waves have enough tiles."""
    block_counts = candidates.rows.groupBy("home", "probe").agg(
        ceil(F.sum("weight")).alias("blocks")
    )
    group_blocks = block_counts.groupBy("home").agg(
        F.min("blocks").alias("few"), F.max("blocks").alias("many")
    )
    replication_factor, n_tiles = (
        group_blocks.filter("few > 1").selectExpr("max(few)", "sum(few * many)").first()
    )
    return (
        min(replication_factor, math.ceil(n_tiles / _MIN_TILES_PER_WAVE))
        if replication_factor
        else 1
    )


def _build_star_candidates(members: DataFrame) -> DataFrame:
    node = col("node")
    candidates = members.select(col("leader").alias("home"), node, "weight").distinct()
    return candidates.withColumns({"component": node, "probe": node == col("home")})


def _build_cross_component_candidates(
    members: MaterializedTable, components: MaterializedTable
) -> DataFrame:
    """Group multi-component buckets by their largest component, so its members are sent only once."""
    non_leaders = members.rows.filter(
        (col("size") > 2) & (col("node") != col("leader"))
    )
    non_leaders = with_component(non_leaders, components)
    largest_component = F.max(struct("count", "component"))["component"]
    mixed_buckets = (
        non_leaders.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(largest_component.alias("home"), count("*").alias("components"))
        .filter(col("components") > 1)
    )
    mixed_members = skew_safe_join(
        non_leaders, mixed_buckets, "bucket", "inner", at_most=members.count
    )
    is_outside_largest = col("component") != col("home")
    probe_flags = when(is_outside_largest, lit([False, True])).otherwise(lit([False]))
    candidates = mixed_members.select("home", "node", "weight", "component").distinct()
    return candidates.withColumn("probe", explode(probe_flags))


def _screen_candidates(
    candidates: MaterializedTable,
    find_prunable: Callable[[DataFrame], DataFrame],
    scratch: ScratchSpace,
) -> MaterializedTable:
    """Prune unmatchable nodes from the ``home`` groups that would be expensive to compare."""
    probe_weights = (
        candidates.rows.filter("probe")
        .groupBy("home")
        .agg(F.sum("weight").alias("load"))
    )
    joined = skew_safe_join(
        candidates.rows, probe_weights, "home", "inner", at_most=candidates.count
    )
    is_expensive = col("load") > _MAX_UNSCREENED_BLOCKS
    if probe_weights.filter(is_expensive).isEmpty():
        return candidates
    nodes = joined.filter(is_expensive).select("node", "component").distinct()
    prunable = scratch.save(
        find_prunable(nodes).select("node", lit(True).alias("hopeless")), "hopeless"
    )
    joined = skew_safe_join(
        joined, prunable.rows, "node", "left", at_most=prunable.count
    )
    return scratch.save(
        joined.filter(~is_expensive | isnull("hopeless"))[candidates.rows.columns],
        "screened",
    )


def _build_tiles(candidates: MaterializedTable) -> DataFrame:
    """Pair every probe block with every target block within each ``home`` group."""
    is_probe = col("probe")
    block_counts = candidates.rows.groupBy("home").agg(
        ceil(F.sum(when(is_probe, col("weight")))).alias("probe_blocks"),
        ceil(F.sum(when(~is_probe, col("weight")))).alias("target_blocks"),
    )

    def select_by_role(probe_column: str, target_column: str) -> Column:
        return when(is_probe, col(probe_column)).otherwise(col(target_column))

    n_own_blocks = select_by_role("probe_blocks", "target_blocks")
    n_opposite_blocks = select_by_role("target_blocks", "probe_blocks")
    return (
        skew_safe_join(
            candidates.rows, block_counts, "home", "inner", at_most=candidates.count
        )
        .withColumn("own", pmod(xxhash64("node"), n_own_blocks) + 1)
        .withColumn("met", explode(sequence(lit(1), n_opposite_blocks)))
        .select(
            xxhash64(
                "home", select_by_role("own", "met"), select_by_role("met", "own")
            ).alias("tile"),
            "node",
            "component",
            "probe",
            (col("component") == col("home")).alias("inside"),
        )
    )


def confirm_where(
    tiles: DataFrame, alike: Callable[[Column, Column], Column]
) -> DataFrame:
    """Verify candidate pairs by applying the ``alike`` predicate to probe and target structs."""
    rows = spread(tiles).select("tile", struct(*tiles.columns).alias("row"))
    probes = rows.filter("row.probe").withColumnRenamed("row", "one")
    targets = rows.filter("not row.probe").withColumnRenamed("row", "other")
    probe, target = col("one"), col("other")
    should_compare = (probe.component != target.component) & (
        target.inside | (probe.node < target.node)
    )
    matches = targets.join(probes.hint("merge"), "tile").filter(
        when(should_compare, alike(probe, target))
    )
    return matches.select(
        probe.component.alias("left"), target.component.alias("right")
    )


class TileMatcher(ABC):
    """Base class for comparing the rows of one tile, addressed by row index."""

    @abstractmethod
    def shortlist(self, probe: int, targets: np.ndarray) -> np.ndarray:
        """Return the targets that pass a vectorised check against the probe."""

    def verify(self, probe: int, target: int) -> bool:
        """Run a more expensive pairwise check. Only called for rows that are not yet connected."""
        return True


def confirm_with(
    tiles: DataFrame, matcher_of: Callable[[pa.Table], TileMatcher]
) -> DataFrame:
    """Verify candidate pairs in Python workers. Each tile emits a spanning forest, not all edges."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        nodes, is_probe, is_inside = (
            tile[name].to_numpy() for name in ("node", "probe", "inside")
        )
        labels = tile["component"].to_numpy().copy()
        matcher, edges = matcher_of(tile), []
        for probe in np.flatnonzero(is_probe):
            should_compare = (
                ~is_probe
                & (labels != labels[probe])
                & (is_inside | (nodes > nodes[probe]))
            )
            for target in (
                matcher.shortlist(probe, np.flatnonzero(should_compare))
                if should_compare.any()
                else ()
            ):
                if labels[target] != labels[probe] and matcher.verify(probe, target):
                    edges.append((labels[probe], labels[target]))
                    labels[labels == labels[target]] = labels[probe]
        left, right = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table({"left": left, "right": right})

    return (
        spread(tiles)
        .groupBy("tile")
        .applyInArrow(build_spanning_forest, "left long, right long")
    )


def spread(rows: DataFrame, key: str = "tile", least_tasks: int = 1) -> DataFrame:
    # These rows are small but compute-heavy, so fix the partition count to prevent AQE coalescing.
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(shuffle_partitions, least_tasks), key)
