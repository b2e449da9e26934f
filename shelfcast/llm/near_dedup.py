"""Near-duplicate document detection using min-max hashing (Ji et al., 2013).

For each random permutation of the shingles, a document's signature stores both the minimum and the
maximum. Each matches between two documents with probability equal to their Jaccard similarity, so
a signature needs half as many permutations as MinHash. The two values are sampled without
replacement, which reduces the estimator's variance. LSH banding of the signatures generates
candidate pairs, which are then verified against the full shingle sets.

Shingles are represented by a 64-bit hash, and whole shingle sets by a 128-bit digest.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from shelfcast.llm import linking
from shelfcast.llm.components import with_component
from shelfcast.llm.scratch import MaterializedTable, ScratchSpace, skew_safe_join, save
from shelfcast.llm.texts import (
    EncodedWords,
    sizes_to_offsets,
    mix_hashes,
    apply_to_texts,
    to_struct_array,
    window_hashes,
)
from shelfcast.operators.joins import join_lookup

_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinMaxHash:
    """Min-max hasher with the similarity threshold and LSH settings for near-duplicate detection.

    A pair with similarity ``s`` shares no band with probability at most ``(1 - s**rows) ** bands``.
    With the defaults, this false negative rate is 2e-6 at the threshold and 5e-9 at 0.8.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 48
    rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.bands % 2:
            raise ValueError("bands must be even: half hold minima and half maxima")

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Random odd multipliers, each of which defines a permutation of the 32-bit integers."""
        shape = (self.bands * self.rows // 2, 1)
        return (
            np.random.default_rng(self.seed).integers(
                2**32, size=shape, dtype=np.uint32
            )
            | 1
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = EncodedWords.of(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        width = self.shingle_words
        shingle_hashes = window_hashes(word_hashes, width)

        def get_shingles(start: int, end: int) -> np.ndarray:
            if end - start >= width:
                sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
                return sorted_hashes[
                    np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                ]
            return window_hashes(word_hashes[start:end], max(end - start, 1))

        return [get_shingles(*span) for span in pairwise(words.bounds.tolist())]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the per-permutation minima followed by the per-permutation maxima."""
        min_hashes = np.full(len(self._multipliers), 2**32 - 1, np.uint32)
        max_hashes = np.zeros_like(min_hashes)
        values = shingles.astype(np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = self._multipliers * values[start : start + _SHINGLE_BATCH_SIZE]
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
            np.maximum(max_hashes, permuted.max(axis=1), out=max_hashes)
        return np.concatenate([min_hashes, max_hashes])

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, shingle set digest and one LSH bucket per band."""
        sets = self.shingle_sets(texts)
        signatures = np.array(
            [self.signature(shingles) for shingles in sets], np.uint64
        )
        buckets = mix_hashes(np.tile(np.arange(self.bands, dtype=np.uint64), len(sets)))
        for row in signatures.reshape(-1, self.rows).T:
            buckets = mix_hashes(buckets + row)
        offsets = np.arange(len(sets) + 1) * self.bands
        digests = [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in sets
        ]
        return to_struct_array(
            n_shingles=pa.array(map(len, sets), pa.int64()),
            digest=pa.array(digests, pa.binary()),
            buckets=pa.ListArray.from_arrays(offsets, buckets.view(np.int64)),
        )

    def listed_sets(self, texts: pa.Array) -> pa.Array:
        sets = [shingles.view(np.int64) for shingles in self.shingle_sets(texts)]
        return pa.array(sets, pa.list_(pa.int64()))


class _JaccardMatcher(linking.TileMatcher):
    """Matcher that computes the exact Jaccard similarity of a probe to the other sets in a tile."""

    def __init__(self, min_percent: int, tile: pa.Table) -> None:
        sets = tile["shingles"].combine_chunks()
        encoded = sets.flatten().dictionary_encode()
        self._codes = encoded.indices.to_numpy()
        self._distinct = len(encoded.dictionary)
        self._bounds = sizes_to_offsets(sets.value_lengths())
        self._min_percent = min_percent

    def shortlist(self, probe: int, targets: np.ndarray) -> np.ndarray:
        offsets = self._bounds
        sizes = np.diff(self._bounds)
        in_probe = np.zeros(self._distinct, np.int32)
        in_probe[self._codes[offsets[probe] : offsets[probe + 1]]] = 1
        intersection_sizes = np.add.reduceat(
            in_probe.take(self._codes), offsets[:-1], dtype=np.int64
        )[targets]
        union_sizes = sizes[probe] + sizes[targets] - intersection_sizes
        return targets[100 * intersection_sizes >= self._min_percent * union_sizes]


def cluster_near_duplicates(
    documents: DataFrame, hasher: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, n_shingles, component_id, kept`` for every row.

    Each document is represented by its set of ``shingle_words``-word shingles, after ASCII
    lowercasing; a shorter document is a single shingle. Two documents are linked if their Jaccard
    similarity is at least ``min_percent``. ``component_id`` is the smallest ID in the connected
    component, and the document with that ID is kept.

    Null or blank text has no shingles and no matches. A row with a null ID has no matches and no
    component, and is kept. Duplicate rows each get the same result. Empty input returns no rows.
    Texts are never truncated. Other columns are ignored.
    """
    texts = documents.select(col("doc_id").cast("long").alias("doc_id"), "text")
    sketch_schema = "n_shingles long, digest binary, buckets array<long>"
    sketch = apply_to_texts("text", hasher.sketches, sketch_schema)

    def load_shingles(nodes: MaterializedTable) -> DataFrame:
        candidate_texts = skew_safe_join(
            texts.toDF("node", "text"), nodes.rows, "node", "semi", at_most=nodes.count
        )
        shingles = apply_to_texts("text", hasher.listed_sets, "array<long>")
        # Filter out blank rows, which can have the same ID as a candidate.
        return candidate_texts.filter(col("text").rlike(r"\S")).select(
            "node", shingles.alias("shingles")
        )

    with ScratchSpace() as scratch:
        sketches = texts.select("doc_id", sketch.alias("sketch")).select(
            "doc_id", "sketch.*"
        )
        sketches = linking.with_canonical_node(
            scratch.save(sketches, "sketches").rows, scratch
        )
        members = sketches.filter(
            (col("doc_id") == col("node")) & (col("n_shingles") > 0)
        )
        members = members.select(
            explode("buckets").alias("bucket"),
            "node",
            linking.node_weight(8 * col("n_shingles")),
        )
        matcher_factory = partial(_JaccardMatcher, hasher.min_percent)
        verify_pairs = partial(linking.confirm_with, matcher_of=matcher_factory)
        find_prunable = partial(_find_low_overlap_nodes, hasher.min_percent)
        components = linking.link_buckets(
            members, load_shingles, verify_pairs, scratch, find_prunable
        )
        clusters = with_component(sketches, components).select(
            "doc_id",
            "n_shingles",
            col("component").alias("component_id"),
            col("doc_id").eqNullSafe(col("component")).alias("kept"),
        )
        return save(clusters, "near-duplicates").rows


def drop_near_duplicates(
    documents: DataFrame, hasher: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return the rows that :func:`cluster_near_duplicates` marks as kept, with all their columns.

    Rows with the same ID are treated as one document and are kept or dropped together.
    """
    duplicate_ids = (
        cluster_near_duplicates(documents, hasher).filter(~col("kept")).select("doc_id")
    )
    deduped = skew_safe_join(
        documents, duplicate_ids, "doc_id", "anti", at_most=duplicate_ids.count()
    )
    return deduped.select(documents["*"])


def _find_low_overlap_nodes(min_percent: int, sets: DataFrame) -> DataFrame:
    """Return nodes that share too few shingles with other components to have a match there.

    Documents that only quote the same passage can fill a bucket. This prunes them in linear time.
    """
    shingles = sets.select("node", "component", explode("shingles").alias("shingle"))
    spans_components = (F.min("component") < F.max("component")).alias("shared")
    shared_shingles = shingles.groupBy("shingle").agg(spans_components).filter("shared")
    has_low_overlap = 100 * count("shared") < min_percent * count("*")
    nodes = (
        join_lookup(shingles, shared_shingles, "shingle")
        .groupBy("node")
        .agg(has_low_overlap.alias("too_few"))
    )
    return nodes.filter("too_few")
