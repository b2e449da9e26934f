"""Pack documents into fixed-length context windows with a configurable source mixture.

Each source is a queue of its documents' tokens, with the documents ordered by hash. Deficit
round-robin (Shreedhar and Varghese, 1995) visits the queues in turn. In each cycle a queue is
credited its quantum (its share of one window), sends as many whole packets as its credit covers,
and carries the remainder over as its deficit. The resulting token stream is split into windows, so
only the final window needs padding.

After ``k`` cycles a queue has been credited ``k`` times its quantum, so its sent token count and
deficit can be computed from ``k`` alone. Each task therefore starts from the same deficits as a
sequential run would, and the result is independent of partitioning.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from shelfcast.llm import texts
from shelfcast.llm.scratch import skew_safe_join, save
from shelfcast.llm.vocabularies import read_vocabulary

_PIECE_SCHEMA = (
    "doc_id long, source string, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)
_VISIT_BATCH_SIZE = 4096
_STRING_BATCH_SIZE = 256


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for sequence packing and the source mixture.

    ``targets`` holds relative source weights. A source without a target is weighted by its share of
    all tokens, so by default every window matches the corpus distribution. No data is repeated or
    dropped: when a queue is exhausted, its share is redistributed to the others. Sources with a
    target and the ``own_queues`` largest sources each get a dedicated queue; all other sources, and
    documents with a null source, share one.

    Each window matches a queue's share to within two packets. Larger packets split documents less
    often.
    """

    window: int = 2048
    packet: int = 16
    targets: Mapping[str, float] | None = None
    own_queues: int = 256
    shard_tokens: int = 1 << 16

    def __post_init__(self) -> None:
        if min([self.window, self.packet, *(self.targets or {}).values()]) <= 0:
            raise ValueError("window, packet and targets must be positive")


@dataclass(frozen=True)
class DeficitRoundRobin:
    """Deficit round-robin scheduler for queues of ``totals`` tokens, credited ``quanta`` per cycle."""

    totals: np.ndarray
    quanta: np.ndarray
    packet: int

    def sent(self, cycles: np.ndarray, queues: np.ndarray) -> np.ndarray:
        """Count the tokens each queue has sent after ``cycles`` cycles; unused credit is its deficit."""
        packets = np.floor(cycles * (self.quanta[queues] / self.packet))
        return np.minimum(packets * self.packet, self.totals[queues]).astype(np.int64)

    def cycle_of(self, queue_offsets: np.ndarray, queues: np.ndarray) -> np.ndarray:
        """Return the zero-based cycle in which the token at each queue offset is sent."""
        packets = queue_offsets // self.packet + 1
        cycles = (
            np.ceil(packets / (self.quanta[queues] / self.packet)).astype(np.int64) - 1
        )
        # Correct off-by-one errors from floating-point rounding.
        too_late = self.sent(cycles, queues) > queue_offsets
        too_early = self.sent(cycles + 1, queues) <= queue_offsets
        return cycles - too_late + too_early

    def position_of(self, queue_offsets: np.ndarray, queues: np.ndarray) -> np.ndarray:
        """Map each queue offset to its zero-based position in the interleaved token stream."""
        all_queues = np.arange(len(self.totals))
        visits, visit_indices = np.unique(
            self.cycle_of(queue_offsets, queues) * len(all_queues) + queues,
            return_inverse=True,
        )
        other_queue_tokens = []
        for batch in np.array_split(
            visits[:, None], len(visits) // _VISIT_BATCH_SIZE + 1
        ):
            cycle, queue = np.divmod(batch, len(all_queues))
            sent = self.sent(cycle + (all_queues < queue), all_queues)
            other_queue_tokens.append(sent.sum(axis=1, where=all_queues != queue))
        return queue_offsets + np.concatenate(other_queue_tokens)[visit_indices]


class _Encoder:
    """Tokenizer wrapper that treats special-token strings as ordinary text.

    If a probe shows that the tokenizer ignores case and whitespace and splits words from
    punctuation, encodings are cached per distinct word, which is many times faster.
    """

    def __init__(self, definition: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._memo = texts.WordCache(self._ids)
        text_ids, *word_ids = self._ids(
            [" The END.\n\nIts,its", "the", " end", ".", "its", ",its"]
        )
        self._by_words = text_ids == list(chain.from_iterable(word_ids))
        self.size = self._tokenizer.get_vocab_size()

    def encode(self, values: pa.Array) -> pa.ListArray:
        if not self._by_words:
            return pa.array(
                list(self._ids(texts.to_list(values))), pa.list_(pa.int32())
            )
        data, offsets = texts.flatten_bytes(values)
        # Don't lowercase a letter if a combining mark may follow, as the pair could compose differently.
        should_lowercase = (data - ord("A") < 26) & (np.roll(data, -1) < 0xCC)
        data = np.where(
            data == ord("\n"), ord(" "), data | should_lowercase * np.uint8(0x20)
        )
        is_boundary = texts.ascii_word_end_mask(data) | (data == ord(" "))
        return self._memo.spell(texts.EncodedWords.between(is_boundary, data, offsets))

    def _ids(self, strings: list[str]) -> Iterator[list[int]]:
        for batch in batched(strings, _STRING_BATCH_SIZE):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield encoding.ids


@lru_cache(maxsize=1)
def _get_encoder(definition: bytes) -> _Encoder:
    # Spark allocates one core per task, so the tokenizer must not start a thread for every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _Encoder(definition)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    mixture: MixtureConfig = MixtureConfig(),
) -> DataFrame:
    """Tokenize ``doc_id, source, text`` rows and split them into pieces assigned to windows.

    Each document is encoded as its token ids followed by ``eos_id``, ``doc_tokens`` in total. A
    piece holds ``length`` tokens beginning at ``start``, stored in ``ids`` as little-endian uint32,
    and is located at ``offset`` in window ``sequence_id``.

    Null or empty text is encoded as just ``eos_id``, and long text spans multiple windows. Every row
    is packed, including duplicates and rows with a null id or source. Empty input produces no
    pieces, and other columns are ignored.
    """
    definition = read_vocabulary(documents.sparkSession, tokenizer_path)
    id_dtype = np.min_scalar_type(max(_get_encoder(definition).size - 1, eos_id))

    def encode(values: pa.Array) -> pa.Array:
        ids = _get_encoder(definition).encode(values)
        offsets = ids.offsets.to_numpy()
        ids_with_eos = np.insert(
            ids.values.to_numpy().astype(id_dtype), offsets[1:], eos_id
        )
        return texts.to_binary_array(ids_with_eos, offsets + np.arange(len(offsets)))

    tokens_df = documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("source").cast("string").alias("source"),
        texts.apply_to_texts(
            "text", encode, "binary", texts.WordCache.SLICE_BYTES
        ).alias("ids"),
    )
    doc_tokens = (octet_length("ids") / id_dtype.itemsize).cast("long")
    tokens_df = save(tokens_df.withColumn("doc_tokens", doc_tokens), "tokens").rows
    queue, scheduler = _plan_queues(tokens_df, mixture)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in texts.slice_by_bytes(batch["ids"]):
                yield _split_into_pieces(
                    batch[row_slice], id_dtype, scheduler, mixture.window
                )

    queued_df = _with_queue_offsets(
        tokens_df.withColumn("queue", queue), scheduler.totals, mixture.shard_tokens
    )
    return queued_df.mapInArrow(split_batches, _PIECE_SCHEMA)


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, window: int = MixtureConfig.window
) -> DataFrame:
    """Concatenate pieces into one padded row per window: ``sequence_id, ids, piece_offsets, n_tokens``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    windows_df = pieces_df.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return windows_df.select(
        "sequence_id",
        rpad(ids, 4 * window, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        col("pieces.offset").alias("piece_offsets"),
        col("n").alias("n_tokens"),
    )


def _plan_queues(
    tokens_df: DataFrame, mixture: MixtureConfig
) -> tuple[Column, DeficitRoundRobin]:
    """Return a column with each document's queue index (0 is the shared queue) and the scheduler."""
    targets = dict(mixture.targets or {})
    sizes_df = (
        tokens_df.dropna(subset="source")
        .groupBy("source")
        .agg(F.sum("doc_tokens").alias("size"))
    )
    sort_keys = ~col("source").isin(list(targets)), desc("size"), "source"
    dedicated_sizes = dict(
        sizes_df.orderBy(*sort_keys).take(len(targets) + mixture.own_queues)
    )
    corpus_tokens = tokens_df.agg(F.sum("doc_tokens")).first()[0] or 1

    queue_totals = np.array(
        [corpus_tokens - sum(dedicated_sizes.values()), *dedicated_sizes.values()]
    )
    names = [None, *dedicated_sizes]
    weights = np.array(
        [
            targets.get(name, size / corpus_tokens)
            for name, size in zip(names, queue_totals)
        ]
    )
    queue = array_position(
        lit(list(dedicated_sizes)).cast("array<string>"), col("source")
    )
    quanta = mixture.window * weights / weights.sum()
    return coalesce(queue, lit(0)).cast("int"), DeficitRoundRobin(
        queue_totals, quanta, mixture.packet
    )


def _with_queue_offsets(
    tokens_df: DataFrame, queue_totals: np.ndarray, shard_tokens: int
) -> DataFrame:
    """Add ``place``, each document's token offset within its queue.

    Each queue is hash-partitioned into shards, and the running sum is computed within and then
    across shards. Longer queues get more shards, so a dominant source does not cause skew.
    """
    shard_counts = (
        np.minimum(queue_totals // shard_tokens, np.sqrt(queue_totals).astype(np.int64))
        + 1
    )
    doc_hash = xxhash64("doc_id", "doc_tokens")
    tokens_df = tokens_df.withColumn(
        "shard", pmod(doc_hash, lit(shard_counts.tolist())[col("queue")])
    )

    def sum_preceding(size_col: str, window: Window) -> Column:
        return F.sum(size_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(size_col)

    sizes_df = tokens_df.groupBy("queue", "shard").agg(
        F.sum("doc_tokens").alias("size")
    )
    shard_start = sum_preceding("size", Window.partitionBy("queue").orderBy("shard"))
    starts_df = sizes_df.select("queue", "shard", shard_start.alias("shard_start"))
    shard_window = Window.partitionBy("queue", "shard").orderBy(
        doc_hash, "doc_id", "source", "ids"
    )
    tokens_df = tokens_df.withColumn("place", sum_preceding("doc_tokens", shard_window))
    tokens_df = skew_safe_join(
        tokens_df, starts_df, ["queue", "shard"], "inner", at_most=shard_counts.sum()
    )
    return tokens_df.withColumn("place", col("shard_start") + col("place"))


def _split_into_pieces(
    batch: pa.RecordBatch, id_dtype: np.dtype, scheduler: DeficitRoundRobin, window: int
) -> pa.RecordBatch:
    """Split documents where the scheduler switches queues and at window boundaries."""
    queues, queue_offsets, sizes = (
        batch[name].to_numpy() for name in ("queue", "place", "doc_tokens")
    )
    doc_indices, packet_offsets, lengths = _split_at_multiples(
        queue_offsets, sizes, scheduler.packet
    )
    positions = scheduler.position_of(packet_offsets, queues[doc_indices])

    is_contiguous = (doc_indices[1:] == doc_indices[:-1]) & (
        positions[1:] == (positions + lengths)[:-1]
    )
    run_starts = np.flatnonzero(np.append(True, ~is_contiguous))
    run_indices, positions, lengths = _split_at_multiples(
        positions[run_starts], np.add.reduceat(lengths, run_starts), window
    )
    doc_indices = doc_indices[run_starts][run_indices]
    offsets = texts.sizes_to_offsets(lengths)
    ids = texts.flatten_bytes(batch["ids"])[0].view(id_dtype).astype("<u4")
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "source": batch["source"].take(doc_indices),
            "start": offsets[:-1] - texts.sizes_to_offsets(sizes)[doc_indices],
            "length": lengths,
            "ids": texts.to_binary_array(ids, offsets),
            "doc_tokens": sizes[doc_indices],
            "sequence_id": positions // window,
            "offset": positions % window,
        }
    )


def _split_at_multiples(
    starts: np.ndarray, lengths: np.ndarray, step: int
) -> tuple[np.ndarray, ...]:
    """Split ranges at multiples of ``step`` and return each part's range index, start and length."""
    ends = starts + lengths
    offsets = texts.sizes_to_offsets((ends - 1) // step - starts // step + 1)
    range_indices = texts.offsets_to_segment_ids(offsets)
    aligned_starts = (
        starts[range_indices] // step
        + np.arange(len(range_indices))
        - offsets[range_indices]
    ) * step
    part_starts = np.maximum(aligned_starts, starts[range_indices])
    return (
        range_indices,
        part_starts,
        np.minimum(aligned_starts + step, ends[range_indices]) - part_starts,
    )
