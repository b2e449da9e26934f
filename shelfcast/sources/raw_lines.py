"""Read source CSV files as unparsed lines: ``file_name, is_header, line_text``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    replace,
    substr,
    url_decode,
    when,
)

from shelfcast.sources.files import Location
from shelfcast.sources.workspace import materialize

SALES_FILES = "goodsale_csv"
TRAFFIC_FILES = "goodsdaily_csv"

_MAX_BROADCAST_FILES = 100_000


def resolve_source_folder(root: Location, name: str) -> Location:
    """Return the CSV source directory: ``root / name`` if it exists, otherwise ``root``."""
    return root / name if (root / name).exists() else root


def read_lines(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the lines of all files in the directory returned by :func:`resolve_source_folder`.

    If a ``<name>.parquet`` archive with columns ``file_name, line_no, line_text`` exists, read it
    instead.
    """
    root = Location(spark, input_dir)
    archive = root / f"{name}.parquet"
    if archive.exists():
        return mark_headers(spark.read.parquet(str(archive)))
    source_dir = resolve_source_folder(root, name)
    text_df = spark.read.text(str(source_dir), recursiveFileLookup=True)
    return mark_headers(
        materialize(with_line_numbers(with_file_metadata(text_df, source_dir)), "lines")
    )


def with_file_metadata(text_df: DataFrame, source_dir: Location) -> DataFrame:
    """Add the metadata required by :func:`with_line_numbers` to a batch or streaming text scan.

    File names are paths relative to ``source_dir``, the scanned directory.
    """
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    return text_df.select(
        substr(path, lit(len(f"{source_dir}/") + 1)).alias("file_name"),
        (col("_metadata.file_block_start") == 0).alias("in_first_block"),
        col("value").alias("line_text"),
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a ``line_no`` that is lowest for each file's first line, even across input splits.

    The numbers depend on how the scan is split, so materialize or cache the result before reuse.
    """
    offset = when(col("in_first_block"), 0).otherwise(1 << 62)
    line_no = (offset + monotonically_increasing_id()).alias("line_no")
    return lines.select("file_name", line_no, "line_text")


def mark_headers(lines: DataFrame) -> DataFrame:
    """Mark the lowest-numbered line of each file as its header."""
    header_keys = lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    if header_keys.count() <= _MAX_BROADCAST_FILES:
        header_keys = broadcast(header_keys)
    # Including the line number in the join key avoids skew from a single very large file.
    marked = lines.join(
        header_keys.withColumn("is_header", lit(True)), header_keys.columns, "left"
    )
    return marked.na.fill({"is_header": False}).select(
        "file_name", "is_header", "line_text"
    )
