"""Read and write CSV tables with headers, preserving text exactly across a round trip."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    inline,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    size,
    sort_array,
    struct,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from shelfcast.functions.csv_fields import ends_inside_quotes
from shelfcast.sources.files import Location
from shelfcast.sources.reports import report_rows
from shelfcast.sources.workspace import materialize, new_folder

# Parser metadata columns: the source file, the raw record if its field count is wrong, and the
# values that failed to parse, by column.
FILE = "_csv_file"
MALFORMED = "_csv_malformed"
UNREADABLE = "_csv_unreadable"

# By default Spark reads "" as null, like an unquoted empty field, and drops NUL inside quotes.
# To preserve these values, set both options to Unicode noncharacters, which do not occur in text.
_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": chr(0xFFFF),
    "charToEscapeQuoteEscaping": chr(0xFFFE),
}

# Cap part file size, because a file with quoted line breaks must be read by a single task.
_RECORDS_PER_PART = 500_000


def read_csv(
    source: Location, types: Mapping[str, str], *, strict: bool = False
) -> DataFrame:
    """Read a CSV file or directory, casting columns to ``types`` by header name.

    Other columns remain strings. No data is dropped silently: :func:`validate_records` writes
    error reports to the shared directory.
    """
    records = read_records(source)
    parsed_cols = {
        name: parse_field(col(name), types[name])
        for name in records.columns
        if name in types
    }
    report_dir = new_folder(source.spark, "csv-reports")
    return validate_records(records, parsed_cols, report_dir, strict=strict).drop(
        UNREADABLE
    )


def read_records(source: Location) -> DataFrame:
    """Read records as strings using each file's own header, adding ``FILE`` and ``MALFORMED``.

    Line breaks inside quotes force Spark to read a file in a single task. A first pass detects
    these multiline files so that all other files remain splittable.
    """
    line = col("value")
    block_start = col("_metadata.file_block_start")
    position = when(
        (block_start == 0) & (trim(line) != ""), monotonically_increasing_id()
    )
    lines = source.spark.read.text(_escape_glob(str(source))).select(
        col("_metadata.file_path").alias("file"), line, position.alias("place")
    )
    # Hash the header: a string result would force a sort-based aggregation over all lines.
    header_hash = min_by(xxhash64(line), "place").alias("header")
    files = lines.groupBy("file").agg(
        header_hash, F.max(ends_inside_quotes(line)).alias("breaks")
    )
    # Safe to collect: this is no larger than the file listing already held on the driver.
    file_groups = (
        files.dropna().groupBy("header", "breaks").agg(sort_array(collect_list("file")))
    )
    group_dfs = [
        _read_file_group(source.spark, paths, line_breaks=is_multiline)
        for _, is_multiline, paths in sorted(
            file_groups.collect(), key=lambda group: group[2]
        )
    ]
    if not group_dfs:
        raise ValueError(f"{source} holds no CSV header")
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), group_dfs)


def parse_field(text: Column, data_type: str) -> Column:
    """Cast a field to ``data_type``, returning null on failure.

    Integer types accept a trailing ``.0``, because many tools write integers that way.
    """
    if data_type in ("int", "bigint"):
        text = when(
            text.contains("."), regexp_replace(text, r"\.0*\s*\z", "")
        ).otherwise(text)
    return text.try_cast(data_type)


def validate_records(
    records: DataFrame,
    parsed_cols: Mapping[str, Column],
    report_dir: Location,
    *,
    strict: bool = False,
) -> DataFrame:
    """Return well-formed records with ``parsed_cols`` applied and an ``UNREADABLE`` column added.

    Records that do not match their header are quarantined in ``malformed_records``. Values that
    fail to parse are reported in ``unreadable_values``. Either case logs a warning, or raises if
    ``strict``. The CSV is parsed only once.
    """

    def build_parse_error(name: str) -> Column:
        entry = struct(lit(name).alias("column"), col(name).alias("text"))
        return when(parsed_cols[name].isNull() & (col(name) != ""), entry)

    parse_errors = map(build_parse_error, parsed_cols)
    unreadable = array_compact(
        array(*parse_errors).cast("array<struct<column string, text string>>")
    )
    parsed = materialize(
        records.withColumns({UNREADABLE: unreadable, **parsed_cols}), "csv"
    )
    file = col(FILE).alias("file")
    is_valid = isnull(MALFORMED)
    valid_records = parsed.filter(is_valid)
    if (
        report_dir.exists()
        or not parsed.filter(~is_valid | (size(UNREADABLE) > 0)).isEmpty()
    ):
        malformed = parsed.filter(~is_valid).select(
            file, col(MALFORMED).alias("record")
        )
        invalid_values = valid_records.select(file, inline(UNREADABLE))
        report_rows(
            malformed,
            report_dir / "malformed_records",
            "records set aside",
            strict=strict,
        )
        report_rows(
            invalid_values,
            report_dir / "unreadable_values",
            "values are unreadable",
            strict=strict,
        )
    return valid_records.drop(FILE, MALFORMED)


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _read_file_group(
    spark: SparkSession, urls: list[str], *, line_breaks: bool
) -> DataFrame:
    paths = [_escape_glob(unquote(url)) for url in urls]
    # Disable column pruning: Spark only checks a record's field count when it parses every field.
    reader = spark.read.options(
        **_READ_OPTIONS, multiLine=line_breaks, columnPruning=False
    )
    schema = reader.csv(paths[0]).schema.add(MALFORMED, StringType())
    records = reader.csv(paths, schema, columnNameOfCorruptRecord=MALFORMED)
    return records.withColumn(FILE, col("_metadata.file_path"))


def write_csv(df: DataFrame, target: Location, *partition_cols: str) -> None:
    """Write a directory of CSV part files with headers, overwriting any previous output."""
    df.write.option("maxRecordsPerFile", _RECORDS_PER_PART).partitionBy(
        *partition_cols
    ).csv(
        target.for_overwrite(),
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def save_csv(df: DataFrame, target: Location) -> DataFrame:
    """Write ``df`` with :func:`write_csv` and read it back with the same schema."""
    write_csv(df, target)
    reader = df.sparkSession.read.options(**_READ_OPTIONS, multiLine=True)
    return reader.schema(df.schema).csv(str(target))
