"""Filter out documents whose text statistics are outliers for their language and source.

Two base rules apply first: a minimum word count and a maximum fraction of words in repeated
passages. Each remaining document gets a feature vector of ratios, transformed to be roughly normal,
and is rejected if that vector is an outlier under its group's robust estimate (see ``outliers``).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, lit, when, xxhash64

from shelfcast.llm import texts
from shelfcast.llm.outliers import RobustFitConfig, with_distances
from shelfcast.llm.scratch import ScratchSpace, skew_safe_join, save, unique_column_name

_REPEAT_WINDOW = 8
_MAX_ECHO_DISTANCE = 3

# Character classes counted within words (RE2 syntax).
_CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^\p{L}\p{M}]",
}
STATISTICS = (
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_dup_lines",
    "n_repeat_words",
    "n_echo_words",
)

# Maps each feature expression to its standard deviation floor, which allows for normal variation
# in clean text even when a group has zero variance.
_FEATURES = {
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / word_chars)": 0.035,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_non_letters / word_chars)": 0.06,
    "sqrt(n_repeat_words / n_words)": 0.2,
    "sqrt(n_echo_words / n_words)": 0.05,
}


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. ``support`` and ``min_group_size`` are passed to :class:`RobustFitConfig`.

    For normally distributed features, 99% of vectors would fall within half of ``max_distance``.
    The margin is wide because the ratios have heavier tails for short documents.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_distance: float = 8.0
    support: float = 0.7
    min_group_size: int = 60


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS``, ``base_failed``, ``distance`` and ``kept`` for each row.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, ``n_repeat_words`` counts
    words in repeated 8-grams, and ``n_echo_words`` counts words equal to one of the previous three.
    Estimates are fitted per ``lang`` and ``source`` on all documents that pass the base rules.

    Null or empty text has no words and fails the base rules. A null language or source forms its own
    group. Small groups fall back to the language-level estimate, then the corpus-level one; if the
    corpus is too small, the distance is null and only the base rules apply. Duplicate rows are each
    counted and get the same result. Text is never truncated. Empty input produces no rows, and other
    columns are ignored.
    """
    stats = texts.apply_to_texts(
        "text", _compute_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )
    stats_df = documents.select("doc_id", "lang", "source", stats.alias("counted"))
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    fit_config = RobustFitConfig(
        tuple(_FEATURES.values()), rules.support, rules.min_group_size
    )
    with ScratchSpace() as scratch:
        stats_df = scratch.save(
            stats_df.select("doc_id", "lang", "source", "counted.*"), "statistics"
        ).rows
        stats_df = stats_df.withColumn(
            "base_failed", (n_words < rules.min_words) | is_repetitive
        )
        stats_df = stats_df.withColumn(
            "features", when(n_words > 0, array(*map(expr, _FEATURES)))
        )
        passes_base_rules = ~col("base_failed")
        stats_df = with_distances(
            stats_df,
            ["lang", "source"],
            passes_base_rules & (n_words > 0),
            fit_config,
            scratch,
        )
        is_accepted = passes_base_rules & (
            coalesce("distance", lit(0.0)) <= rules.max_distance
        )
        results_df = stats_df.select(
            "doc_id", *STATISTICS, "base_failed", "distance", is_accepted.alias("kept")
        )
        return save(results_df, "quality").rows


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all columns.

    Rows with the same id, text, language and source are kept or dropped together.
    """
    row_hash = xxhash64("doc_id", "text", "lang", "source")
    results_df = evaluate_quality(documents.withColumn("doc_id", row_hash), rules)
    join_key = unique_column_name(documents, "row")
    rejected_df = results_df.filter(~col("kept")).select(col("doc_id").alias(join_key))
    accepted_df = skew_safe_join(
        documents.withColumn(join_key, row_hash),
        rejected_df,
        join_key,
        "anti",
        at_most=rejected_df.count(),
    )
    return accepted_df.drop(join_key)


def _compute_statistics(values: pa.Array) -> pa.Array:
    words = texts.EncodedWords.of(values)
    doc_indices = texts.offsets_to_segment_ids(words.bounds)

    def sum_per_document(counts: pa.Array) -> np.ndarray:
        return words.totals(counts.to_numpy().take(words.codes))

    return texts.to_struct_array(
        n_words=words.counts,
        word_chars=sum_per_document(pc.utf8_length(words.vocabulary)),
        **{
            name: sum_per_document(pc.count_substring_regex(words.vocabulary, pattern))
            for name, pattern in _CHARACTER_CLASSES.items()
        },
        n_dup_lines=np.fromiter(
            map(_count_duplicate_lines, texts.to_list(values.cast(pa.binary()))), int
        ),
        n_repeat_words=words.totals(_in_repeated_window(words.codes, doc_indices)),
        n_echo_words=words.totals(_flag_echo_words(words.codes, doc_indices)),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _in_repeated_window(codes: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Flag words in repeated n-grams.

    Word hashes include the document index, so n-grams only match within the same document.
    """
    word_hashes = texts.mix_hashes((doc_indices << 32 | codes).view(np.uint64))
    ngram_hashes = texts.window_hashes(word_hashes, _REPEAT_WINDOW)
    sorted_hashes = np.sort(ngram_hashes)
    is_repeated = pc.is_in(
        ngram_hashes,
        pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]),
    )
    is_start = is_repeated.to_numpy(zero_copy_only=False)
    is_covered = np.zeros(len(codes), bool)
    for shift in range(_REPEAT_WINDOW):
        is_covered[shift : shift + len(is_start)] |= is_start
    return is_covered


def _flag_echo_words(codes: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    is_repeated = np.zeros(len(codes), bool)
    for lag in range(1, _MAX_ECHO_DISTANCE + 1):
        is_repeated[lag:] |= (codes[lag:] == codes[:-lag]) & (
            doc_indices[lag:] == doc_indices[:-lag]
        )
    return is_repeated
