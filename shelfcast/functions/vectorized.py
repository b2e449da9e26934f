"""Vectorized NumPy UDFs for recurrences and linear algebra that are poorly suited to SQL."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from shelfcast.cluster import ship_package


def to_matrix(column: pa.Array) -> np.ndarray:
    """Convert a column of numbers or equal-length arrays to a matrix with one row per element.

    The input must not contain nulls.
    """
    values = column.flatten() if pa.types.is_nested(column.type) else column
    return values.to_numpy().astype(float, copy=False).reshape(len(column), -1)


def apply_to_series(
    series_col: str,
    func: Callable[[np.ndarray], dict[str, np.ndarray]],
    schema_ddl: str,
) -> Column:
    """Apply ``func`` to batches of equal-length arrays, passed as a matrix with one array per row.

    ``func`` must return one vector per field in ``schema_ddl``, the schema of the result struct.
    """
    ship_package(SparkSession.active())

    def apply_batch(batch: pa.Array) -> pa.Array:
        results = func(to_matrix(batch))
        return pa.StructArray.from_arrays(list(results.values()), names=list(results))

    return arrow_udf(apply_batch, schema_ddl)(series_col)


def dot(left_col: str, right_col: str) -> Column:
    """Compute the row-wise dot product of two columns of equal-length arrays.

    For 100 elements this is at least twice as fast as either SQL alternative: Spark interprets
    ``zip_with`` and ``aggregate``, and an unrolled sum is too large to JIT-compile.
    """
    ship_package(SparkSession.active())

    def dot_batch(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(np.einsum("ij,ij->i", to_matrix(a), to_matrix(b)))

    return arrow_udf(dot_batch, "double")(left_col, right_col)


def dot_with_row(
    vector_col: str, key_col: str, row_keys: np.ndarray, matrix: np.ndarray
) -> Column:
    """Compute the dot product of ``vector_col`` and the ``matrix`` row looked up by ``key_col``.

    ``row_keys`` must be sorted in ascending order. The matrix is sent once per task instead of
    with every row.
    """
    ship_package(SparkSession.active())

    def dot_batch(vectors: pa.Array, lookup_keys: pa.Array) -> pa.Array:
        matched_rows = matrix[np.searchsorted(row_keys, lookup_keys.to_numpy())]
        return pa.array(np.einsum("ij,ij->i", to_matrix(vectors), matched_rows))

    return arrow_udf(dot_batch, "double")(vector_col, key_col)
