"""Five-stage pipeline that turns raw documents into packed training windows.

Stage order matters. Quality filtering runs first, so line deduplication never retains the copy
from a low-quality document. Line deduplication runs before near-duplicate removal, so shared
boilerplate cannot inflate document similarity. PII is masked after both, so identical placeholder
tags cannot inflate it either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from shelfcast.llm import jobs, line_dedup, near_dedup, pii, quality
from shelfcast.llm.scratch import ScratchSpace, unique_column_name


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outliers for their language and source."""
    return quality.drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines and drop any documents left blank as a result."""
    removed_col = unique_column_name(docs, "removed_lines")
    deduped_df = line_dedup.dedup_lines(docs, numbers_column=removed_col)
    should_keep = (size(removed_col) == 0) | col("text").rlike(r"\S")
    return _recompute_n_chars(deduped_df.filter(should_keep).drop(removed_col))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return near_dedup.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace plain or obfuscated addresses, card numbers and phone numbers with tags."""
    return _recompute_n_chars(pii.redact_personal_data(docs))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split document tokens into chunks and pack them into full, source-balanced windows."""
    return jobs.pack_corpus(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("pii", mask_personal_data),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage reads the previous stage's output from the shared scratch directory. The first
    stage drops null and empty texts. An empty input table produces an empty result.
    """
    docs = jobs.read_corpus(spark, sf_dir)
    *cleaning_stages, (_, packing_stage) = STAGES
    with ScratchSpace() as scratch:
        for name, stage in cleaning_stages:
            docs = scratch.save(stage(spark, docs, sf_dir), name).rows
        # Packing materializes its tokens, so the result stays valid after scratch cleanup.
        return packing_stage(spark, docs, sf_dir)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
