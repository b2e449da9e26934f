"""Byte-level BPE tokenization, implemented as a tree reduction.

Encodings form a monoid: the empty encoding is the identity, and :meth:`BytePairTokenizer.join`
combines the encodings of two strings into the encoding of their concatenation. This works because
a token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent
pair. (The first merge across a token boundary would also occur with only those two tokens
present.) ``join`` therefore re-encodes a window around the boundary, doubling it until its
outermost tokens are unchanged. At that point every adjacent pair comes from a valid encoding, so
nothing outside the window can change.

Each match of the split pattern is encoded by recursively halving it and joining the results. Halves
repeat across words and are cached, and even a multi-megabyte match takes roughly linear time.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from shelfcast.cluster import ship_package
from shelfcast.llm import texts
from shelfcast.llm.vocabularies import read_vocabulary

# Pre-tokenization pattern. Tokens never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)

_NO_RANK = 2**31
_MAX_CACHE_ENTRIES = 1 << 17
_MAX_CACHE_ENTRY_BYTES = 16
_MAX_CACHE_ENTRY_TOKENS = 4
_FAN_IN = 32

type Tokens = tuple[int, ...]


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes before which a split leaves pre-tokenization unchanged."""
    is_visible_ascii = (data > ord(" ")) & (data < 0x7F)
    # Non-ASCII whitespace starts with one of the lead bytes C2, E1, E2 or E3.
    starts_non_whitespace = (data > ord(" ")) & (data != 0xC2) & (data - 0xE1 > 2)
    split_mask = texts.ascii_word_end_mask(data)
    split_mask[1:] |= is_visible_ascii[:-1] & (data[1:] == ord("\n"))
    split_mask[:-1] |= (data[:-1] == ord(" ")) & starts_non_whitespace[1:]
    return split_mask


class BytePairTokenizer:
    """BPE tokenizer built from a rank file with one Base64-encoded token and its rank per line."""

    def __init__(self, rank_file: bytes) -> None:
        entries = map(bytes.split, filter(None, rank_file.splitlines()))
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._spelling = {rank: token for token, rank in self._ranks.items()}
        self._spellings = pa.array(
            map(self._spelling.get, range(max(self._spelling) + 1))
        )
        self._reduce_short = lru_cache(_MAX_CACHE_ENTRIES)(self._reduce)
        self._recode_short = lru_cache(_MAX_CACHE_ENTRIES)(self._recode)
        self._stretches = texts.WordCache(
            lambda segments: map(self._encode_stretch, segments)
        )

    def merge(self, data: bytes) -> Tokens:
        """Apply standard BPE: merge the leftmost lowest-rank pair until no merges remain."""
        get_rank = self._ranks.get
        parts = [data[i : i + 1] for i in range(len(data))]
        ranks = [get_rank(left + right, _NO_RANK) for left, right in pairwise(parts)]
        while (min_rank := min(ranks, default=_NO_RANK)) != _NO_RANK:
            idx = ranks.index(min_rank)
            parts[idx] += parts.pop(idx + 1)
            del ranks[idx]
            if idx:
                ranks[idx - 1] = get_rank(parts[idx - 1] + parts[idx], _NO_RANK)
            if idx < len(ranks):
                ranks[idx] = get_rank(parts[idx] + parts[idx + 1], _NO_RANK)
        return tuple(map(self._ranks.__getitem__, parts))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into the encoding of their concatenated bytes."""
        if not left or not right:
            return left + right
        n_left = n_right = 1
        while True:
            reencode = (
                self._recode_short
                if n_left + n_right <= _MAX_CACHE_ENTRY_TOKENS
                else self._recode
            )
            window = reencode(left[-n_left:] + right[:n_right])
            left_stable = n_left >= len(left) or window[0] == left[-n_left]
            right_stable = n_right >= len(right) or window[-1] == right[n_right - 1]
            if left_stable and right_stable:
                return left[:-n_left] + window + right[n_right:]
            n_left = n_left if left_stable else 2 * n_left
            n_right = n_right if right_stable else 2 * n_right

    def encode(self, batch: pa.Array) -> pa.ListArray:
        """Tokenize each text, encoding each distinct segment between safe split points once."""
        data, offsets = texts.flatten_bytes(batch)
        return self._stretches.spell(
            texts.EncodedWords.between(_find_safe_split_points(data), data, offsets)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode token ID lists to bytes, concatenating level by level across the whole batch."""
        nodes = self._spellings.take(ids.flatten())
        sizes = ids.value_lengths().fill_null(0).to_numpy()
        while True:
            node_offsets = texts.sizes_to_offsets(sizes)
            sizes = np.maximum(-(-sizes // _FAN_IN), 1)
            group_offsets = texts.sizes_to_offsets(sizes)
            row_ids = texts.offsets_to_segment_ids(group_offsets)
            group_starts = (
                node_offsets[row_ids]
                + (np.arange(len(row_ids)) - group_offsets[row_ids]) * _FAN_IN
            )
            groups = pa.ListArray.from_arrays(
                np.append(group_starts, len(nodes)), nodes
            )
            nodes = pc.binary_join(groups, pa.scalar(b""))
            if len(nodes) == len(ids):
                return nodes

    def _recode(self, tokens: Tokens) -> Tokens:
        return self.merge(b"".join(map(self._spelling.__getitem__, tokens)))

    def _reduce(self, data: bytes) -> Tokens:
        if len(data) == 1:
            return (self._ranks[data],)
        mid = len(data) // 2
        encode_half = (
            self._reduce_short if mid < _MAX_CACHE_ENTRY_BYTES else self._reduce
        )
        return self.join(encode_half(data[:mid]), encode_half(data[mid:]))

    def _encode_match(self, match: str) -> Tokens:
        """Encode a match, using an exact vocabulary entry even if no merges would produce it."""
        data = match.encode()
        return (self._ranks[data],) if data in self._ranks else self._reduce(data)

    def _encode_stretch(self, segment: str) -> Tokens:
        return tuple(
            chain.from_iterable(map(self._encode_match, _SPLIT_REGEX.findall(segment)))
        )


@lru_cache(maxsize=1)
def _get_tokenizer(rank_file: bytes) -> BytePairTokenizer:
    return BytePairTokenizer(rank_file)


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column using the given rank file, without special tokens.

    Null or empty text yields no IDs. Rows are encoded independently and never truncated. An empty
    input table produces an empty result.
    """
    rank_file = read_vocabulary(docs.sparkSession, ranks_path)

    def encode_batch(batch: pa.Array) -> pa.Array:
        return _get_tokenizer(rank_file).encode(batch)

    ids = texts.apply_to_texts(
        "text", encode_batch, "array<int>", texts.WordCache.SLICE_BYTES
    )
    return docs.withColumn("ids", ids)


def decode(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, which may hold partial UTF-8 characters.

    A null or empty array yields empty bytes, an array containing a null yields null, and an
    unknown ID raises an error.
    """
    ship_package(encoded_df.sparkSession)
    rank_file = read_vocabulary(encoded_df.sparkSession, ranks_path)

    def decode_batch(ids: pa.Array) -> pa.Array:
        slices = texts.slice_by_size(
            ids.value_lengths().fill_null(0).to_numpy(), texts.SLICE_BYTES
        )
        return pa.concat_arrays(
            [_get_tokenizer(rank_file).decode(ids[rows]) for rows in slices]
        )

    return encoded_df.withColumn("decoded", arrow_udf(decode_batch, "binary")("ids"))


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Combine :func:`encode` and :func:`decode`, using one Python worker instead of two."""
    rank_file = read_vocabulary(docs.sparkSession, ranks_path)

    def round_trip_batch(batch: pa.Array) -> pa.Array:
        ids = _get_tokenizer(rank_file).encode(batch)
        return texts.to_struct_array(
            ids=ids, decoded=_get_tokenizer(rank_file).decode(ids)
        )

    schema_ddl = "ids array<int>, decoded binary"
    result = texts.apply_to_texts(
        "text", round_trip_batch, schema_ddl, texts.WordCache.SLICE_BYTES
    )
    return docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})
