"""Test min-max hashing against exact all-pairs set comparison."""

import re
from random import Random

import numpy as np
from shelfcast.llm.near_dedup import (
    MinMaxHash,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpora import brute_force_components, create_documents_df


def shingles(text: str | None) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def test_empty_input_preserves_columns(spark):
    documents = create_documents_df(spark, [])
    deduplicated = drop_near_duplicates(documents)
    assert (deduplicated.columns, deduplicated.count()) == (documents.columns, 0)


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    hasher = MinMaxHash()
    rng = np.random.default_rng(4)
    estimates = []
    for _ in range(3000):
        values = rng.integers(2**64, size=4, dtype=np.uint64)
        estimates.append(
            np.mean(hasher.signature(values[:3]) == hasher.signature(values[1:]))
        )
    assert abs(np.mean(estimates) - 0.5) < 0.003
    assert np.var(estimates) < 0.8 * 0.25 / (hasher.bands * hasher.rows)
