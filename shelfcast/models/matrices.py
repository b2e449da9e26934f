"""Grouped aggregation with NumPy matrices as partial aggregates.

Each task pre-aggregates its rows per group before the shuffle, and the partial aggregates are
merged by tree reduction. This is insensitive to group size and handles all groups in one pass.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from shelfcast.cluster import ship_package
from shelfcast.functions.vectorized import to_matrix

MATRIX_COLUMN = "matrix"

# Per-task limits: upstream tasks merged per group, and groups held in memory before flushing.
_FAN_IN = 256
_MAX_OPEN_GROUPS = 1024

type Keyed = Iterable[tuple[tuple, np.ndarray]]


def to_bytes(matrix: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, matrix)
    return buffer.getvalue()


def from_bytes(data: bytes) -> np.ndarray:
    return np.load(io.BytesIO(data))


def pack_blocks(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack the non-key columns into blocks of at most one Arrow batch, for repeated passes."""
    return _map_matrices(df, keys, lambda matrices: matrices)


def aggregate(
    df: DataFrame,
    keys: Sequence[str],
    summarize: Callable[[tuple, np.ndarray], np.ndarray],
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Return one row per group: the ``keys`` and a ``matrix`` to decode with :func:`from_bytes`.

    ``df`` holds the keys and either :func:`pack_blocks` output or columns ``to_matrix`` accepts.
    ``summarize`` maps a key and a batch of its rows to a partial aggregate; ``merge`` combines two.
    """

    def aggregate_partition(matrices: Keyed) -> Keyed:
        return _merge_by_key(
            ((key, summarize(key, matrix)) for key, matrix in matrices), merge
        )

    partials = _map_matrices(df, keys, aggregate_partition)
    num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        num_tasks = math.ceil(num_tasks / _FAN_IN)
        partials = _merge_level(partials, keys, merge, num_tasks)
        if num_tasks == 1:
            return partials


def totals(
    df: DataFrame,
    keys: Sequence[str],
    summarize: Callable[[tuple, np.ndarray], np.ndarray],
) -> dict[tuple, np.ndarray]:
    """Sum with :func:`aggregate` and collect to the driver. Only for a bounded number of groups."""
    groups = aggregate(df, keys, summarize, np.add).collect()
    return {tuple(key): from_bytes(matrix) for *key, matrix in groups}


def _merge_level(
    partials: DataFrame, keys: Sequence[str], merge: Callable, num_tasks: int
) -> DataFrame:
    """Reduce each group to at most ``num_tasks`` partial aggregates."""
    arrow_schema = to_arrow_schema(partials.schema)

    def merge_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _to_batches(
            _merge_by_key(_to_matrices(batches, keys), merge), arrow_schema
        )

    salted = partials.withColumn("branch", spark_partition_id() % num_tasks)
    return salted.groupBy(*keys, "branch").applyInArrow(merge_group, partials.schema)


def _merge_by_key(partials: Keyed, merge: Callable) -> Keyed:
    groups: dict[tuple, np.ndarray] = {}
    for key, matrix in partials:
        groups[key] = merge(groups[key], matrix) if key in groups else matrix
        if len(groups) > _MAX_OPEN_GROUPS:
            yield from groups.items()
            groups = {}
    yield from groups.items()


def _map_matrices(
    df: DataFrame, keys: Sequence[str], transform: Callable[[Keyed], Keyed]
) -> DataFrame:
    ship_package(df.sparkSession)
    key_fields = [StructField(key, df.schema[key].dataType) for key in keys]
    spark_schema = StructType([*key_fields, StructField(MATRIX_COLUMN, BinaryType())])
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: _to_batches(
            transform(_to_matrices(batches, keys)), arrow_schema
        ),
        spark_schema,
    )


def _to_matrices(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Keyed:
    for batch in batches:
        if MATRIX_COLUMN in batch.column_names:
            for block in batch.to_pylist():
                yield tuple(block[key] for key in keys), from_bytes(
                    block[MATRIX_COLUMN]
                )
        elif batch.num_rows:
            yield from _split_by_key(batch, keys)


def _split_by_key(batch: pa.RecordBatch, keys: Sequence[str]) -> Keyed:
    values = np.hstack(
        [to_matrix(column) for column in batch.drop_columns(keys).columns]
    )
    if not keys:
        yield (), values
        return
    indexed = pa.table(
        {**{key: batch[key] for key in keys}, "row": np.arange(batch.num_rows)}
    )
    groups = indexed.group_by(list(keys), use_threads=False).aggregate(
        [("row", "list")]
    )
    for key, row_indices in zip(groups.select(keys).to_pylist(), groups["row_list"]):
        yield tuple(key.values()), values[row_indices.values.to_numpy()]


def _to_batches(matrices: Keyed, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for key, matrix in matrices:
        yield pa.record_batch(
            [[value] for value in (*key, to_bytes(matrix))], schema=schema
        )
