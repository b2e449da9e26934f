"""Nearest-centroid language identification.

Each text is represented as an L2-normalized TF-IDF vector of hashed character 1- to 3-grams.
Spherical k-means fits several centroids per language, so that short, repetitive or otherwise
unusual texts get their own. A text is assigned the language of the centroid with the highest cosine
similarity, and is rejected if it falls outside the radius fitted to that language's examples.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, map_from_arrays, pmod, xxhash64

from shelfcast.cluster import ship_package
from shelfcast.llm.texts import (
    code_points,
    apply_to_texts,
    readable,
    to_struct_array,
    to_list,
)

UNDETERMINED = "und"

_FEATURE_BITS = 13
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE_CODE_POINT = ord(" ")

# Index of the extra slot in the document frequency array that holds the total document count.
_ANY_FEATURE = -1


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table mapping letters to lowercase and non-letters to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalpha() else _SPACE_CODE_POINT for c in characters),
        np.uint32,
    )


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed n-gram feature indices and counts, both empty if the text has no letters."""
    letters = _build_lowercase_table().take(code_points(f" {text} "))
    is_letter = letters != _SPACE_CODE_POINT
    letters = letters[np.append(True, is_letter[1:] | is_letter[:-1])]
    if len(letters) == 1:
        return np.empty(0, int), np.empty(0, int)
    hashes = [letters * _HASH_MULTIPLIER]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] + letters[offset:]) * _HASH_MULTIPLIER)
    counts = np.bincount(np.concatenate(hashes) >> (32 - _FEATURE_BITS))
    features = np.flatnonzero(counts > 0)
    return features, counts[features]


def _compute_tfidf_vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    features, counts = _count_ngrams(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, values / np.linalg.norm(values)


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid language classifier.

    ``centroids`` has one column for each entry of ``languages`` and ``radii``.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: list[float]

    def nearest(self, text: str) -> tuple[str, float, bool]:
        """Return the nearest language, its cosine similarity, and whether the text is rejected."""
        features, values = _compute_tfidf_vector(text, self.idf)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, True
        similarities = values @ self.centroids.take(features, axis=0)
        best_index = similarities.argmax()
        similarity = min(float(similarities[best_index]), 1.0)
        return (
            self.languages[best_index],
            similarity,
            1 - similarity > self.radii[best_index],
        )


def fit_language_model(
    examples: DataFrame,
    *,
    centroids_per_language: int = 6,
    examples_per_language: int = 1500,
    rejection_rate: float = 0.01,
) -> LanguageModel:
    """Fit a language classifier on the ``text`` and ``lang`` columns.

    Rows with a null language are ignored, and texts without letters contribute no features.

    Document frequencies use all labelled examples. Centroids and radii are fitted on a deduplicated
    sample of at most ``examples_per_language`` texts. Sampling by text hash downsamples frequent
    languages before the shuffle. Each language's radius excludes a ``rejection_rate`` fraction of
    its sample.
    """
    ship_package(examples.sparkSession)
    labelled = examples.filter(isnotnull("lang")).select(
        "lang", readable("text").alias("text")
    )
    idf = _compute_idf(labelled)

    def fit_language(group: pa.Table) -> pa.Table:
        texts = group.sort_by("draw")["text"][:examples_per_language].to_pylist()
        centroids, radius = _fit_centroids(
            texts, idf, centroids_per_language, rejection_rate
        )
        return pa.table(
            {
                "lang": pa.repeat(group["lang"][0], len(centroids)),
                "radius": pa.repeat(radius, len(centroids)),
                "centroid": pa.array(list(centroids), pa.list_(pa.float32())),
            }
        )

    lang_counts = labelled.groupBy("lang").count().collect()
    lang_count = map_from_arrays(
        lit([row["lang"] for row in lang_counts]).cast("array<string>"),
        lit([row["count"] for row in lang_counts]).cast("array<long>"),
    )[col("lang")]
    centroids_df = (
        labelled.withColumn("draw", pmod(xxhash64("text"), lit(2**52)) / 2**52)
        .filter(col("draw") * lang_count < examples_per_language)
        .distinct()
        .groupBy("lang")
        .applyInArrow(fit_language, "lang string, radius double, centroid array<float>")
    )
    rows = sorted(centroids_df.collect())
    centroids = np.array([row.centroid for row in rows], np.float32).reshape(
        -1, _NUM_FEATURES
    )
    languages = [row.lang for row in rows]
    radii = [row.radius for row in rows]
    return LanguageModel(idf, np.ascontiguousarray(centroids.T), languages, radii)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity) and ``rejected``, based only on ``text``.

    A rejected text still reports its nearest language, but should be treated as an unknown one.
    If the text is null or has no letters, or the model is empty, the prediction is ``und`` with
    score 0 and is rejected. Ties go to the language that sorts first. Rows are classified
    independently and without truncation, and empty input returns no rows.
    """

    def predict(texts: pa.Array) -> pa.Array:
        languages, scores, rejected = map(
            pa.array, zip(*map(model.nearest, to_list(texts)))
        )
        return to_struct_array(lang_pred=languages, score=scores, rejected=rejected)

    pred = apply_to_texts(
        "text", predict, "lang_pred string, score double, rejected boolean"
    )
    return documents.withColumns(
        {name: pred[name] for name in ("lang_pred", "score", "rejected")}
    )


def _compute_idf(examples: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_NUM_FEATURES + 1, np.int64)
        for batch in batches:
            doc_freqs[_ANY_FEATURE] += len(batch)
            for text in batch["text"]:
                doc_freqs[_count_ngrams(text.as_py())[0]] += 1
        features = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"feature": features, "documents": doc_freqs[features]})

    counts = examples.select("text").mapInArrow(
        count_doc_freqs, "feature long, documents long"
    )
    doc_freqs = np.zeros(_NUM_FEATURES + 1)
    for feature, total in counts.groupBy("feature").sum("documents").collect():
        doc_freqs[feature] = total
    return 1 + np.log(
        (1 + doc_freqs[_ANY_FEATURE]) / (1 + doc_freqs[:_NUM_FEATURES]),
        dtype=np.float32,
    )


def _fit_centroids(
    texts: list[str], idf: np.ndarray, n_centroids: int, rejection_rate: float
) -> tuple[np.ndarray, float]:
    """Run spherical k-means on one language's distinct texts; return the centroids and radius."""
    sparse_vectors = [_compute_tfidf_vector(text, idf) for text in texts]
    sparse_vectors = [vector for vector in sparse_vectors if len(vector[0])]
    vectors = np.zeros((len(sparse_vectors), _NUM_FEATURES), np.float32)
    if not sparse_vectors:
        return vectors, 0.0
    for row, (features, values) in zip(vectors, sparse_vectors):
        row[features] = values

    centroids = vectors[:n_centroids]
    mean_similarity = -1.0
    while (similarities := vectors @ centroids.T).max(
        axis=1
    ).mean() > mean_similarity + 1e-5:
        mean_similarity = similarities.max(axis=1).mean()
        assignments = similarities.argmax(axis=1)
        sums = (assignments == np.unique(assignments)[:, None]).astype(
            np.float32
        ) @ vectors
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return (
        centroids,
        float(np.quantile(1 - similarities.max(axis=1), 1 - rejection_rate)) + 1e-5,
    )
