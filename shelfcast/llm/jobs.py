"""Jobs that apply the operators to the Parquet tables in an input directory.

When an operator's output is large, its job reports counts and digests for comparing runs. Jobs
that train a model hold out a fixed subset of the documents for evaluation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from shelfcast.llm import (
    bpe,
    chat,
    language,
    line_dedup,
    near_dedup,
    packing,
    pii,
    quality,
    toxicity,
)
from shelfcast.llm.vocabularies import vocabulary_path

_BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
_CHAT_TOKENIZER_FILE = "byte_bpe_50k.json"
_PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
_END_OF_DOCUMENT_ID = 1


def read_corpus(
    spark: SparkSession, input_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{table}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    return (
        (crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest.

    The per-kind counts and the digest exclude obfuscated spans.
    """
    detections = pii.find_personal_data(read_corpus(spark, input_dir))
    plain_spans = F.filter("spans", lambda span: ~span.disguised)

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    def count_plain_spans(kind: str) -> Column:
        return size(F.filter(plain_spans, lambda span: span.kind == kind)).cast("long")

    return detections.select(
        "doc_id",
        *(count_plain_spans(kind).alias(f"n_{kind}") for kind in pii.PII_KINDS),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (size("spans") - size(plain_spans)).cast("long").alias("n_disguised"),
    )


def languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    documents = read_corpus(spark, input_dir)
    held_out = _in_fold(2, 4)
    model = language.fit_language_model(documents.filter(~held_out))
    predictions = language.identify_languages(documents, model)
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels from training."""
    documents = read_corpus(spark, input_dir)
    held_out = _in_fold(0, 5)
    labels = read_corpus(spark, input_dir, "labels").filter(~held_out)
    scores = toxicity.score_toxicity(
        documents, toxicity.fit_toxicity_model(documents, labels)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id", held_out, "score", predicted, "n_clauses", "clause_weight"
    )


def bpe_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    ranks_path = vocabulary_path(_BPE_RANKS_FILE, tokenizer_dir)
    return bpe.round_trip(read_corpus(spark, input_dir), ranks_path).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove lines that duplicate earlier ones, and report the removed lines per document."""
    documents = line_dedup.dedup_lines(
        read_corpus(spark, input_dir).select("doc_id", "text")
    )
    return documents.withColumn("n_removed_lines", size("removed_lines").cast("long"))


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rule and outlier checks."""
    results = quality.evaluate_quality(read_corpus(spark, input_dir))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    first_cols = "doc_id", *count_cols, "base_failed", "kept"
    return results.select(
        *first_cols, *(col for col in results.columns if col not in first_cols)
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the retained copy."""
    return near_dedup.cluster_near_duplicates(read_corpus(spark, input_dir))


def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its token ID checksum."""
    return pack_corpus(read_corpus(spark, input_dir), tokenizer_dir).drop("ids")


def pack_corpus(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return document chunks packed into 2,048-token sequences, each stratified by source."""
    tokenizer_path = vocabulary_path(_PACKING_TOKENIZER_FILE, tokenizer_dir)
    chunks = packing.pack_documents(documents, tokenizer_path, _END_OF_DOCUMENT_ID)
    position_cols = "doc_tokens", "sequence_id", "offset"
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, *position_cols, "source", "ids"
    )


def audit_chat_format(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations, then compute digests of the decoded turns and loss text.

    Hashing is incremental: it needs a conversation's parts in order, but only one at a time.
    """
    vocab_path = vocabulary_path(_CHAT_TOKENIZER_FILE, tokenizer_dir)
    parts = chat.decode_conversations(
        chat.format_conversations(turns, vocab_path), vocab_path
    )
    sort_cols = "conv_id", "section", "part"
    return (
        parts.select(
            *sort_cols, "turns", "loss_text", length("formatted").alias("chars")
        )
        .repartition("conv_id")
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(
            _digest_conversations,
            "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
            "formatted_chars long",
        )
    )


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parts = chain.from_iterable(batch.to_pylist() for batch in batches)
    digests = (
        _digest_conversation(*group)
        for group in groupby(parts, lambda part: part["conv_id"])
    )
    for rows in batched(digests, 1000):
        batch = pa.RecordBatch.from_pylist(list(rows))
        yield batch.set_column(0, "conv_id", batch["conv_id"].cast(pa.int64()))


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        for turn in part["turns"]:
            turns_hash.update(f"{turn['role']}\n{turn['text']}\n".encode())
        loss_hash.update(part["loss_text"].encode())
        n_turns += len(part["turns"])
        loss_chars += len(part["loss_text"])
        formatted_chars += part["chars"]
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
