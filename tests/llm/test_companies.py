"""Test that packed bins yield the same candidate groups as grouping by bucket."""

from collections import Counter
from random import Random

import pytest

from shelfcast.llm import companies
from shelfcast.llm.scratch import ScratchSpace


@pytest.mark.parametrize(("members_per_bin", "parts"), [(10, 2), (10**6, 1)])
def test_finds_all_shared_buckets_and_unbucketed_members(
    spark, monkeypatch, members_per_bin, parts
):
    monkeypatch.setattr(companies, "_MEMBERS_PER_BIN", members_per_bin)
    rng, unbucketed_nodes = Random(25), [0, 0, 7, 63]
    sizes = [*[1] * 2000, *[2] * 300, *range(3, 40), 1025]
    node_lists = [
        *(sorted(rng.choices(range(64), k=size)) for size in sizes),
        [5, 5, 5],
    ]
    buckets = {rng.getrandbits(64) - 2**63: nodes for nodes in node_lists} | {
        0: [0, 1],
        -1: [2, 63],
    }
    rows = [
        (bucket, node, bucket) for bucket, nodes in buckets.items() for node in nodes
    ]
    rows += [(None, node, node) for node in unbucketed_nodes]
    members = spark.createDataFrame(rows, "bucket long, node long, lot long")
    with ScratchSpace() as scratch:
        groups = companies.companies(members, len(rows), 64, scratch, parts).collect()

    actual = [row for row in groups for _ in range(row.times)]
    expected = Counter(
        tuple(nodes) for nodes in buckets.values() if len(set(nodes)) > 1
    )
    assert Counter(tuple(row.nodes) for row in actual if not row.loose) == expected
    assert (
        sorted(node for row in actual if row.loose for node in row.nodes)
        == unbucketed_nodes
    )
