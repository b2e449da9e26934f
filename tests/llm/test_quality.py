"""Test quality statistics against plain Python, and robust distances against NumPy and labels."""

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit
from shelfcast.llm.outliers import RobustFitConfig, with_distances
from shelfcast.llm.quality import drop_low_quality, evaluate_quality
from shelfcast.llm.scratch import ScratchSpace
from tests.llm.corpora import create_documents_df

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def expected_base_row(doc_id: int | None, text: str | None) -> tuple:
    word_re = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_re.findall(text or "")
    lines = list(filter(word_re.search, (text or "").split("\n")))
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    word_stats = len(words), sum(map(len, words))
    return (
        doc_id,
        *word_stats,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_robust_distances_detect_masked_outlier_cluster(spark):
    """A quarter of the rows break the inliers' correlation but stay within each feature's range."""
    rng = np.random.default_rng(17)
    config = RobustFitConfig((0.01, 0.01))
    covariance = np.array([[1, 0.97], [0.97, 1]])
    inliers = rng.multivariate_normal([0, 0], covariance, 3000)
    points = np.vstack([inliers, rng.normal([2.5, -2.5], 0.1, (1000, 2))])
    df = spark.createDataFrame(
        pa.table({"n": range(len(points)), "features": list(points)})
    )
    with ScratchSpace() as scratch:
        actual = (
            with_distances(df, [], lit(True), config, scratch)
            .orderBy("n")
            .toPandas()
            .distance
        )

    def mahalanobis(subset: np.ndarray, scale: float) -> np.ndarray:
        centred = points - subset.mean(axis=0)
        subset_cov = scale * np.cov(subset.T) + 1e-4 * np.eye(2)
        return np.sqrt(np.sum(centred @ np.linalg.inv(subset_cov) * centred, axis=1))

    expected = mahalanobis(inliers, 1)
    for _ in range(50):
        expected = mahalanobis(points[np.argsort(expected)[:2800]], config.consistency)
    np.testing.assert_allclose(actual, expected, rtol=0.03, atol=0.03)
    assert actual[3000:].min() > 10 and mahalanobis(points, 1)[3000:].max() < 3


def test_empty_input(spark):
    assert drop_low_quality(create_documents_df(spark, [])).isEmpty()
