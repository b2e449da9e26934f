"""Vectorised Arrow and NumPy helpers for processing text within a task in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from shelfcast.cluster import ship_package

SLICE_BYTES = 2 << 20

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def readable(text: Column | str) -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size is at most ``limit`` plus one row."""
    slice_ids = sizes_to_offsets(sizes)[:-1] // limit
    boundaries = np.flatnonzero(np.diff(slice_ids)) + 1
    return (slice(*span) for span in pairwise([0, *boundaries.tolist(), len(sizes)]))


def slice_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Group whole texts into contiguous slices of roughly ``limit`` bytes."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def apply_to_texts(
    text: Column | str,
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF to slices of texts sanitised by :func:`readable`."""
    ship_package(SparkSession.active())

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                batch_fn(texts[row_slice])
                for row_slice in slice_by_bytes(texts, slice_bytes)
            ]
        )

    return arrow_udf(apply, return_type)(readable(text))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    offsets = sizes_to_offsets(pc.binary_length(values).to_numpy())
    data = pa.concat_arrays([values]).buffers()[2]
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array holding the raw bytes of each segment of ``values``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def ascii_word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the non-letter ASCII bytes that follow an ASCII letter."""
    is_letter = (data | 0x20) - ord("a") < 26
    is_word_end = ~is_letter & (data < 0x80)
    is_word_end[1:] &= is_letter[:-1]
    return is_word_end


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    product = hashes * _GOLDEN_RATIO_64
    product ^= product >> np.uint64(32)
    return product


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``width`` hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for shift in range(width):
        combined = mix_hashes(combined + hashes[shift : shift + n_windows])
    return combined


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words for a batch of texts, so each distinct word is processed only once.

    Text ``i`` consists of ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split texts into words on ASCII whitespace (space and U+0009 to U+000D)."""
        parts = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(parts.values).to_numpy() > 0
        return cls._listed(
            parts.values.filter(is_word), sizes_to_offsets(is_word)[parts.offsets]
        )

    @classmethod
    def between(
        cls, is_boundary: np.ndarray, data: np.ndarray, offsets: np.ndarray
    ) -> EncodedWords:
        """Split flattened text bytes into words at text offsets and wherever ``is_boundary`` is set."""
        is_boundary = np.append(is_boundary, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return cls._listed(
            to_binary_array(data, boundaries).view(pa.string()),
            np.searchsorted(boundaries, offsets),
        )

    @classmethod
    def _listed(cls, words: pa.Array, offsets: np.ndarray) -> EncodedWords:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word occurrence, in order."""
        word_bytes = to_list(self.vocabulary.cast(pa.binary()))
        return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            self.codes
        ]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, one integer per word occurrence, for each text."""
        return np.diff(sizes_to_offsets(values)[self.bounds])


class WordCache:
    """Caches the list of integers that ``encode_fn`` returns for each word, in two Arrow arrays.

    When full, it evicts the most recently added words, which tend to be the rarest. Each lookup
    scans the whole cache, so texts should be passed in slices of ``SLICE_BYTES``.
    """

    SLICE_BYTES = 8 << 20
    CAPACITY_BYTES = 40 << 20

    def __init__(
        self, encode_fn: Callable[[list[str]], Iterable[Sequence[int]]]
    ) -> None:
        self._compute = encode_fn
        self._words = pa.array([], pa.string())
        self._lists = pa.array([], pa.list_(pa.int32()))

    def spell(self, words: EncodedWords) -> pa.ListArray:
        """Return the concatenated word encodings for each text, computing any that are not cached."""
        cache_to_vocab = (
            pc.index_in(self._words, words.vocabulary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(cache_to_vocab >= 0)
        vocab_to_cache = np.full(len(words.vocabulary), -1)
        vocab_to_cache[cache_to_vocab[hits]] = hits
        misses = np.flatnonzero(vocab_to_cache < 0)
        vocab_to_cache[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words.vocabulary.take(misses).cast(pa.string()))

        encodings = self._lists.take(vocab_to_cache).take(words.codes)
        if (
            cache_bytes := self._words.nbytes + self._lists.nbytes
        ) > self.CAPACITY_BYTES:
            n_retained = len(self._words) * self.CAPACITY_BYTES // cache_bytes * 7 // 8
            self._words, self._lists = (
                self._words[:n_retained],
                self._lists[:n_retained],
            )
        return pa.ListArray.from_arrays(
            encodings.offsets.take(words.bounds), encodings.values
        )

    def _learn(self, words: pa.Array) -> None:
        encodings = pa.array(list(self._compute(to_list(words))), self._lists.type)
        self._words = pa.concat_arrays([self._words, words])
        self._lists = pa.concat_arrays([self._lists, encodings])
