"""Test fuzzy line deduplication against a Python reference implementation."""

import re
import struct
from random import Random

import numpy as np
import pytest
import regex
from xxhash import xxh64_intdigest
from shelfcast.llm.line_dedup import (
    LineDedupConfig,
    dedup_lines,
    compute_line_simhashes,
)
from tests.llm import corpora
from tests.llm.corpora import random_text, create_documents_df


def tokenize_line(line: str) -> tuple[str, ...]:
    return tuple(regex.findall(r"[\p{L}\p{N}\p{M}]+", line.lower()))


def simhash(words: tuple[str, ...]) -> np.ndarray:
    """Return the SimHash as four longs. Spark's xxhash64 seeds with 42, then with the previous hash."""
    features = sorted(
        {struct.pack("<Q", xxh64_intdigest(word.encode(), 42)) for word in words}
    )
    seeds = [xxh64_intdigest(struct.pack("<i", index), 42) for index in range(4)]
    hashes = np.array(
        [[xxh64_intdigest(word, seed) for seed in seeds] for word in features], "<u8"
    )
    bit_counts = np.unpackbits(hashes.view(np.uint8), axis=1).sum(axis=0)
    return np.packbits(2 * bit_counts > len(features)).view("<i8")


def expected_rows(rows: list[tuple], min_similarity_pct: int = 80) -> list[tuple]:
    tokenized_lines = {
        tokenize_line(line) for _, text in rows for line in (text or "").split("\n")
    } - {()}

    def is_near_duplicate(a: tuple, b: tuple) -> bool:
        max_edits = max(len(a), len(b)) * (100 - min_similarity_pct) // 100
        return (
            abs(len(a) - len(b)) <= max_edits
            and corpora.edit_distance(a, b) <= max_edits
        )

    components = corpora.brute_force_components(
        sorted(tokenized_lines), is_near_duplicate
    )
    seen = set()
    expected = []
    for doc_id, text in rows:
        retained_lines, removed_indices = [], []
        for index, line in enumerate((text or "").split("\n")):
            component = components.get(tokenize_line(line))
            (
                removed_indices.append(index)
                if component and component in seen
                else retained_lines.append(line)
            )
            seen.add(component)
        expected.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                removed_indices,
                "extra",
                "extra",
            )
        )
    return expected


def test_simhash_plan_has_one_exchange_and_no_python_udfs(spark):
    long_line = " ".join(f"w{n}" for n in range(70_000))
    boundary_line = " ".join(long_line.split()[: 2**15 - 1])
    texts = create_documents_df(spark, [(1, long_line), (2, boundary_line)]).selectExpr(
        "doc_id", "text", "1 document"
    )
    lines = compute_line_simhashes(texts, LineDedupConfig())
    first, second = sorted(lines.collect())
    assert (first.n_words, second.simhash) == (
        70_000,
        simhash(tokenize_line(boundary_line)).tolist(),
    )
    plan = (
        lines._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
    )
    assert plan.count("Exchange") == 1 and not re.search(
        "Python|Pandas|MapInArrow", plan
    )


def test_empty_input(spark):
    assert dedup_lines(create_documents_df(spark, [])).isEmpty()


def test_longer_simhash_does_not_add_aggregate_columns(spark):
    line = random_text(Random(22), 33)
    texts = create_documents_df(spark, [(1, line)]).selectExpr(
        "doc_id", "text", "1 document"
    )
    lines = compute_line_simhashes(texts, LineDedupConfig(simhash_bits=512))
    assert (
        lines._jdf.queryExecution().executedPlan().toString().count("partial_sum") == 16
    )
    (actual,) = lines.collect()
    assert (
        len(actual.simhash) == 8
        and actual.simhash[:4] == simhash(tokenize_line(line)).tolist()
    )
