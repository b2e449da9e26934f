"""Group nodes by hash bucket, optimized for very many buckets that are mostly singletons.

Shuffling a row costs far more than shuffling an array element. Each member is therefore packed
into one long (bucket in the high bits, node in the low bits) and collected into one array per
*bin* of buckets. Sorting that array makes each bucket's members contiguous, and only non-singleton
buckets are converted back to rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    expr,
    lit,
    pmod,
    posexplode,
    sort_array,
    xxhash64,
)

from shelfcast.llm.scratch import ScratchSpace

_MEMBERS_PER_BIN = 32_000

# Rows are limited to 2 GB, so an array of longs has fewer than 2**_LENGTH_BITS elements.
_LENGTH_BITS = 28


def companies(
    members: DataFrame,
    n_members: int,
    n_nodes: int,
    scratch: ScratchSpace,
    parts: int = 1,
) -> DataFrame:
    """Return each sorted group of ``nodes`` sharing a bucket, with its bucket count as ``times``.

    ``members`` has about ``n_members`` rows of ``bucket, node, lot``. A node is an integer below
    ``n_nodes`` and is listed once per membership. A bucket is a hash, and its members must fit in
    one task. Only the leading hash bits are compared, so two buckets may occasionally collide, but
    a bucket is never split. All members with a null bucket are returned, in rows flagged ``loose``.

    Members are processed in ``parts`` sequential batches, so only one batch's shuffle data is on
    disk at a time. ``lot`` determines the batch and must be constant within a bucket. A group that
    occurs in several batches produces one row per batch.
    """
    bits = n_nodes.bit_length()
    n_bins = n_members // (parts * _MEMBERS_PER_BIN) + 1
    results = []
    packed = expr(
        f"coalesce(shiftleft(shiftright(bucket, {bits}) | 1, {bits}), 0) | node"
    )
    bin_id = pmod(coalesce("bucket", xxhash64("node")), lit(n_bins)).alias("bin")
    for batch_index in range(parts):
        batch = members.filter(pmod("lot", lit(parts)) == batch_index)
        bins = batch.select(bin_id, packed.alias("member")).groupBy("bin")
        bins = bins.agg(sort_array(collect_list("member")).alias("packed"))
        groups = (
            _unpack_bins(bins, bits)
            .groupBy("nodes", "loose")
            .agg(count("*").alias("times"))
        )
        results.append(scratch.save(groups, "companies").rows)
    return reduce(lambda acc, df: acc.union(df), results)


def _unpack_bins(bins: DataFrame, bits: int) -> DataFrame:
    """Unpack sorted ``packed`` arrays into one ``nodes, loose`` row per bucket.

    The lowest ``bits`` bits of each element hold the node, and the rest identify the bucket.
    Buckets with only one distinct node are dropped, except for the null bucket.
    """

    def same_bucket_at(offset: str) -> str:
        return f"(shiftright(get(packed, first + {offset}) ^ member, {bits}) <=> 0)"

    is_null_bucket = f"shiftright(member, {bits}) = 0"
    df = bins.select("packed", posexplode("packed").alias("first", "member"))
    df = df.filter(
        f"({same_bucket_at('1')} OR {is_null_bucket}) AND NOT {same_bucket_at('-1')}"
    )
    df = df.withColumn("last", lit(0))
    for power in reversed(range(_LENGTH_BITS)):
        next_offset = f"last + {1 << power}"
        df = df.withColumn(
            "last", expr(f"if({same_bucket_at(next_offset)}, {next_offset}, last)")
        )
    # Use explode to keep the slice in codegen; otherwise each row would copy its entire bin.
    slice_expr = "explode(array(slice(packed, first + 1, last + 1))) AS stretch"
    df = df.selectExpr(slice_expr, f"{is_null_bucket} AS loose")
    df = df.filter("loose OR element_at(stretch, 1) != element_at(stretch, -1)")
    return df.selectExpr(
        f"transform(stretch, one -> one & {(1 << bits) - 1}L) AS nodes", "loose"
    )
