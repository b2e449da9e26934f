"""Toxicity scoring for text, based on clauses matched by a weighted grammar.

Labelled data is used to learn additional insult terms (words or stems, in any language) and to
calibrate a text's total clause weight to a probability. The grammar is in ``abuse_grammar``.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    exp,
    explode,
    greatest,
    least,
    length,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    struct,
    substring,
    when,
    xxhash64,
)

from shelfcast.llm import texts
from shelfcast.llm.abuse_grammar import ENGLISH_LEXICON, Symbol, score_clauses
from shelfcast.llm.scratch import ScratchSpace

# Matches a word, including internal apostrophes. Compatible with both Java and the regex module.
_WORD_PATTERN = r"[\p{L}\p{M}]++(?:'[\p{L}\p{M}]++){0,2}"
_TOKEN_REGEX = regex.compile(rf"{_WORD_PATTERN}|\p{{P}}")

_STEM_MARK = "*"
_STEM_LENGTHS = range(3, 9)
_MIN_LIKELIHOOD_RATIO = 8
_MIN_GAIN = 1.75


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity model whose defaults flag English text with one targeted or two untargeted insults.

    ``insults`` holds (term, strength in percent) pairs; a term ending in ``*`` is a stem.
    ``coefficients`` apply to the intercept, ``log1p(clause_weight)`` and ``log1p(n_words)``.
    """

    words: tuple[tuple[Symbol, str], ...] = tuple(ENGLISH_LEXICON.items())
    insults: tuple[tuple[str, int], ...] = ()
    coefficients: tuple[float, float, float] = (-4.5, 5.0, 0.0)


class _Matcher:
    """Tokenizes texts into symbols and applies the grammar to candidate sentences."""

    def __init__(self, model: ToxicityModel) -> None:
        entries = [(term, Symbol.INSULT, percent) for term, percent in model.insults]
        entries += [
            (word, symbol, 100)
            for symbol, words in model.words
            for word in words.split()
        ]
        self._lexicon = {
            term: percent << 8 | symbol for term, symbol, percent in entries
        }
        self._stems = tuple(
            term[:-1] for term, _ in model.insults if term.endswith(_STEM_MARK)
        )
        self._memo = texts.WordCache(lambda words: map(self._entries_of, words))

    def _entries_of(self, word: str) -> tuple[int, ...]:
        tokens = _TOKEN_REGEX.findall(word.lower().replace("’", "'"))
        return tuple(filter(None, map(self._entry_of, tokens)))

    def _entry_of(self, token: str) -> int | None:
        if token in self._lexicon:
            return self._lexicon[token]
        if token.startswith(self._stems):
            return max(
                self._lexicon.get(token[:n] + _STEM_MARK, 0) for n in _STEM_LENGTHS
            )
        return Symbol.WORD if token[0].isalpha() else None

    def match(self, values: pa.Array) -> pa.Array:
        words = texts.EncodedWords.of(pc.ascii_lower(values))
        entries = self._memo.spell(words)
        percents, symbols = np.divmod(entries.values.to_numpy(), 256)
        offsets = entries.offsets.to_numpy()
        symbols[_find_unclosed_quotes(symbols, offsets)] = Symbol.WORD
        quote_indices = np.flatnonzero(symbols == Symbol.QUOTE)
        sentence_offsets = np.union1d(
            offsets, np.flatnonzero(symbols == Symbol.SENTENCE_END) + 1
        )
        abuse_indices = np.flatnonzero(
            (symbols == Symbol.INSULT) | (symbols == Symbol.VIOLENCE)
        )
        sentences = np.unique(
            np.searchsorted(sentence_offsets, abuse_indices, side="right")
        )
        starts = sentence_offsets[sentences - 1]
        ends = sentence_offsets[sentences]

        weights = np.zeros(len(values))
        n_clauses = np.zeros(len(values), np.int64)
        text_indices = np.searchsorted(offsets, starts, side="right") - 1
        in_quotes = np.searchsorted(quote_indices, starts) % 2 == 1
        for text_index, start, end, quoted in zip(
            text_indices, starts, ends, in_quotes
        ):
            strengths = percents[start:end] / 100
            scores = score_clauses(
                symbols[start:end].tolist(), strengths.tolist(), quoted=quoted
            )
            weights[text_index] += sum(scores)
            n_clauses[text_index] += len(scores)
        return texts.to_struct_array(
            clause_weight=weights, n_clauses=n_clauses, n_words=words.counts
        )


def _find_unclosed_quotes(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the last quotation mark in each text with an odd number of them."""
    quote_indices = np.flatnonzero(symbols == Symbol.QUOTE)
    quote_offsets = np.searchsorted(quote_indices, offsets)
    return quote_indices[quote_offsets[1:][np.diff(quote_offsets) % 2 == 1] - 1]


_get_matcher = lru_cache(maxsize=1)(_Matcher)


def _match_batch(model: ToxicityModel, values: pa.Array) -> pa.Array:
    return _get_matcher(replace(model, coefficients=ToxicityModel.coefficients)).match(
        values
    )


def _match_column(model: ToxicityModel) -> Column:
    schema = "clause_weight double, n_clauses long, n_words long"
    return texts.apply_to_texts(
        "text", partial(_match_batch, model), schema, texts.WordCache.SLICE_BYTES
    )


def _regressors(match_stats: Column) -> list[Column]:
    return [
        lit(1.0),
        log1p(match_stats["clause_weight"]),
        log1p(match_stats["n_words"]),
    ]


def score_toxicity(
    documents: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add a toxicity ``score`` in [0, 1] and the underlying ``n_clauses`` and ``clause_weight``.

    Only ``text`` is read. Null or empty texts match no clauses and get a low score. Rows are
    scored independently and without truncation. Empty input produces an empty DataFrame.
    """
    match_stats = _match_column(model)
    logit = sum(
        coef * value
        for coef, value in zip(model.coefficients, _regressors(match_stats))
    )
    clause_cols = {name: match_stats[name] for name in ("n_clauses", "clause_weight")}
    return documents.withColumns({"score": 1 / (1 + exp(-logit)), **clause_cols})


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    base_model: ToxicityModel = ToxicityModel(),
    *,
    max_examples: int = 20_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Extend ``base_model`` by training on documents with ``doc_id, toxic`` labels of 0 or 1.

    Samples at most ``max_examples`` documents by ID hash and selects insults from the top
    ``max_terms`` candidate terms. Texts are deduplicated and null labels are ignored.
    Returns ``base_model`` unchanged if there are no examples.
    """
    valid_labels = labels.filter(col("toxic").isin(0, 1)).select("doc_id", "toxic")
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "toxic").limit(
        max_examples
    )
    examples = (
        documents.select("doc_id", texts.readable("text").alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    with ScratchSpace() as scratch:
        examples = scratch.save(examples, "toxicity-examples").rows
        model = replace(
            base_model,
            insults=base_model.insults
            + _learn_insults(examples, base_model, max_terms),
        )
        data = examples.select(*_regressors(_match_column(model)), "toxic").collect()
    data = np.array(sorted(data), float).reshape(-1, 4)
    return replace(
        model,
        coefficients=_fit_logistic_regression(
            data[:, :3], data[:, 3], base_model.coefficients
        ),
    )


def _count_terms(examples: DataFrame, *group_cols: str) -> DataFrame:
    """Count words and their stems, counting each distinct word once per text."""
    words = array_distinct(regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0))
    word = col("word")
    stems = (
        when(length(word) >= n, concat(substring(word, 1, n), lit(_STEM_MARK)))
        for n in _STEM_LENGTHS
    )
    counts = (
        examples.withColumn("word", explode(words)).groupBy(*group_cols, word).count()
    )
    terms = counts.withColumn("term", explode(array(word, *stems))).dropna(
        subset="term"
    )
    return terms.groupBy(*group_cols, "term").agg(F.sum("count").alias("count"))


def _learn_insults(
    examples: DataFrame, base_model: ToxicityModel, max_terms: int
) -> tuple[tuple[str, int], ...]:
    """Find terms overrepresented in toxic texts that explain labels the base model does not."""
    match_stats = _match_column(base_model)
    # A toxic label counts as explained once the text has two insults, or more for long texts.
    required_weight = greatest(lit(2.0), match_stats["n_words"] / 200)
    toxic_df = examples.filter("toxic = 1").select(
        "text",
        xxhash64("text").alias("example"),
        required_weight.alias("needed"),
        greatest(1 - match_stats["clause_weight"] / required_weight, lit(0.0)).alias(
            "unexplained"
        ),
    )
    chars_by_label = dict(
        examples.groupBy("toxic").agg(F.sum(length("text") + 1)).collect()
    )
    if len(chars_by_label) < 2:
        return ()

    hits = _count_terms(toxic_df, "example", "needed", "unexplained").filter(
        col("unexplained") > 0
    )
    hit = struct(
        "example", "unexplained", (col("count") / col("needed")).alias("share")
    )
    toxic_term_stats = hits.groupBy("term").agg(
        F.sum("count").alias("in_toxic"),
        F.sum(least(hit["share"], hit["unexplained"])).alias("gain"),
        collect_list(hit).alias("hits"),
    )
    clean_term_counts = _count_terms(examples.filter("toxic = 0")).toDF(
        "term", "in_clean"
    )
    ratio = (
        col("in_toxic")
        / (col("in_clean") + 1)
        * (chars_by_label[0] / chars_by_label[1])
    )
    candidates = (
        toxic_term_stats.filter(col("gain") >= _MIN_GAIN)
        .join(clean_term_counts, "term", "left")
        .fillna({"in_clean": 0})
        .filter(ratio >= _MIN_LIKELIHOOD_RATIO)
        .withColumn("purity", col("in_toxic") / (col("in_toxic") + col("in_clean")))
        .orderBy(desc(col("gain") * col("purity")), "term")
    )
    return tuple(
        _greedy_cover(candidates.select("term", "purity", "hits").take(max_terms))
    )


def _greedy_cover(candidates: list) -> Iterator[tuple[str, int]]:
    """Select terms by lazy greedy set cover until the marginal gain falls below ``_MIN_GAIN``."""
    uncovered = {hit.example: hit.unexplained for row in candidates for hit in row.hits}
    heap = [(-np.inf, -len(row.term), row.term, row) for row in candidates]
    heapq.heapify(heap)
    while heap:
        neg_gain_bound, *tiebreakers, row = heapq.heappop(heap)
        coverage = sum(min(hit.share, uncovered[hit.example]) for hit in row.hits)
        gain = round(coverage * (2 * row.purity - 1), 9)
        if gain < _MIN_GAIN:
            continue
        if gain < -neg_gain_bound:
            heapq.heappush(heap, (-gain, *tiebreakers, row))
            continue
        for hit in row.hits:
            uncovered[hit.example] = max(uncovered[hit.example] - hit.share, 0)
        yield row.term, round(100 * row.purity)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: tuple
) -> tuple[float, ...]:
    """Fit a logistic regression with a unit-variance Gaussian prior centred on ``prior``.

    The prior regularises the coefficients when there are few labels. Updates use an upper bound
    on the Hessian, so they cannot overshoot.
    """
    weights = np.array(prior)
    inv_hessian_bound = np.linalg.inv(features.T @ features / 4 + np.eye(len(prior)))
    while True:
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        step = inv_hessian_bound @ (
            features.T @ (labels - probabilities) + prior - weights
        )
        weights += step
        if np.abs(step).max() < 1e-6:
            return tuple(weights.tolist())
