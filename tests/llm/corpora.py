"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

needs_tokenizers = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="TOKENIZER_DIR must name the tokenizer files' folder",
)

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n\n",
    "x",
    "12345 67",
    "\0",
    "a b  c 　 d\x85e\x1c f \x1f\x1f g",
    "😀😀 👩‍👩‍👧 𝔘nicode",
    "ÀÉ İı ẞ ΣΑΣ J̌ é ́",
    "汉字没有空格，也没有关系。",
    "It's   they'll 'S ''s  \n x  ",
    "<|endoftext|> \\ \" ' %s {0}",
]

# Column names that the operators use internally or add to their output.
CONFLICTING_COLUMN_NAMES = """
    node bucket component weight digest tile line line_no words document numbers row group features
    distance kept score spans ids queue shard place start length count first size section part
""".split()


def random_text(
    rng: Random, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_random_words(rng: Random, text: str, count: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), count):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of ``doc_id, text[, lang, source]``, plus columns to test name collisions."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA
    )
    documents = spark.createDataFrame(arrow_table).coalesce(2)
    return documents.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def brute_force_components[T: Hashable](
    nodes: Sequence[T], has_edge: Callable[[T, T], bool]
) -> dict:
    """Compute connected components by comparing every pair of nodes."""
    labels = {node: node for node in nodes}
    for left, right in combinations(labels, 2):
        if labels[left] != labels[right] and has_edge(left, right):
            low, high = sorted((labels[left], labels[right]))
            labels.update(
                {node: low for node, label in labels.items() if label == high}
            )
    return labels


def edit_distance(source: Sequence, target: Sequence) -> int:
    row = list(range(len(target) + 1))
    for i, left in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(target):
            row.append(
                min(prev_row[j] + (left != right), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]
