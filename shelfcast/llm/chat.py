"""Format conversations as training text with an offset-aligned loss mask.

Each conversation is rendered in full and encoded once, so its tokens exactly match what the model
will see. Trainable spans are recorded during rendering, and binary search finds the tokens whose
offsets overlap them. Template markers are special tokens, so no token crosses a message boundary.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, floor, lit
from tokenizers import Tokenizer

from shelfcast.cluster import ship_package
from shelfcast.llm.texts import SLICE_BYTES, readable
from shelfcast.llm.vocabularies import read_vocabulary

_FORMATTED_ARROW_TYPES = {
    "conv_id": pa.int64(),
    "section": pa.int64(),
    "part": pa.int64(),
    "formatted": pa.string(),
    "ids": pa.list_(pa.int32()),
    "loss_mask": pa.list_(pa.bool_()),
}
_FORMATTED_SCHEMA = (
    "conv_id long, section long, part long, formatted string, ids array<int>, "
    "loss_mask array<boolean>"
)


class Turn(NamedTuple):
    role: str
    text: str


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``start``, role, ``body``, text, ``end``.

    Within roles and texts, these markers and the ``reserved`` control strings of other templates
    are escaped with a backslash after their first character. Sequences that already look escaped
    get one more, which keeps escaping reversible. All other backslashes are left unchanged.
    """

    start: str = "<|start|>"
    body: str = "<|message|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    @property
    def markers(self) -> list[str]:
        return [self.start, self.body, self.end]

    @cached_property
    def _controls(self) -> re.Pattern:
        """Regex matching the first character of a control string and any backslashes after it."""
        controls = (*self.markers, *self.reserved)
        patterns = (
            rf"{re.escape(text[0])}\\*+(?={re.escape(text[1:])})" for text in controls
        )
        return re.compile("|".join(patterns))

    def escape(self, text: str) -> str:
        return self._controls.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._controls.sub(lambda match: match[0].removesuffix("\\"), text)

    def render(self, turns: Iterable[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Return the formatted conversation and its trainable spans in ascending order."""
        parts, spans, offset = [], [], 0
        for role, text in turns:
            header = self.start + self.escape(role) + self.body
            body = self.escape(text)
            if role in self.trained_roles:
                spans.append((offset + len(header), offset + len(header) + len(body)))
            parts += header, body, self.end
            offset += len(header) + len(body) + len(self.end)
        return "".join(parts), spans

    def parse(self, formatted: str) -> list[Turn]:
        """Parse text produced by :meth:`render` back into turns."""
        turns = (
            turn.removeprefix(self.start) for turn in formatted.split(self.end)[:-1]
        )
        return [Turn(*map(self.unescape, turn.split(self.body))) for turn in turns]


def overlap_mask(token_spans: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ``token_spans`` that overlap any of ``spans``.

    Both arrays must be in ascending order, and ``spans`` must be disjoint.
    """
    starts = np.searchsorted(token_spans[:, 1], spans[:, 0], side="right")
    ends = np.searchsorted(token_spans[:, 0], spans[:, 1], side="left")
    mask = np.zeros(len(token_spans), bool)
    for start, end in zip(starts, ends):
        mask[start:end] = True
    return mask


@lru_cache(maxsize=1)
def _tokenizer(definition: bytes, template: ChatTemplate) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.add_special_tokens(template.markers)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # A post-processor may trim whitespace from the offsets, which would drop it from the mask.
    tokenizer.post_processor = None
    return tokenizer


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    *,
    section_turns: int = 4096,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Render and tokenize conversations, and compute their loss masks.

    Takes ``conv_id, turn, role, text`` and returns
    ``conv_id, section, part, formatted, ids, loss_mask``.

    Each conversation produces one row unless it is too large for a single task. Turns are
    partitioned into sections of ``section_turns`` turn numbers, and a section starts a new part
    after ``part_chars`` characters. Concatenating the rows in ``section, part`` order gives exactly
    the unsplit result. An individual message is never split.

    Null roles and texts are treated as empty strings. Turns with a null number sort last, ties are
    broken by role and text, and duplicate rows are kept as repeated turns. Rows with a null
    ``conv_id`` form one conversation. Empty input returns no rows, and other columns are ignored.
    """
    ship_package(turns.sparkSession)
    definition = read_vocabulary(turns.sparkSession, tokenizer_path)

    def format_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        tokenizer = _tokenizer(definition, template)
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for key, section_rows in groupby(
            rows, lambda row: (row["conv_id"], row["section"])
        ):
            messages = (Turn(row["role"], row["text"]) for row in section_rows)
            sized_turns = (
                (turn, len(template.start) + len(turn.text)) for turn in messages
            )
            for part_index, part in enumerate(_batch_by_size(sized_turns, part_chars)):
                formatted, spans = template.render(part)
                encoding = tokenizer.encode(formatted, add_special_tokens=False)
                mask = overlap_mask(
                    _to_span_array(encoding.offsets), _to_span_array(spans)
                )
                ids = np.array(encoding.ids, np.int32)
                yield (*key, part_index, formatted, ids, mask), len(formatted)

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _batch_by_size(format_parts(batches), SLICE_BYTES):
            yield pa.record_batch(
                list(zip(*rows)), schema=pa.schema(_FORMATTED_ARROW_TYPES)
            )

    section = coalesce(floor(col("turn") / section_turns), lit(2**63 - 1))
    return (
        turns.select(
            col("conv_id").cast("long"), section, "turn", *map(readable, Turn._fields)
        )
        .toDF("conv_id", "section", "turn", *Turn._fields)
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", *Turn._fields)
        .mapInArrow(format_batches, _FORMATTED_SCHEMA)
    )


def decode_conversations(
    formatted: DataFrame, tokenizer_path: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add ``turns`` decoded from ``ids``, and ``loss_text`` from the tokens ``loss_mask`` selects.

    Used to audit the output of :func:`format_conversations`. Requires a lossless tokenizer.
    """
    ship_package(formatted.sparkSession)
    definition = read_vocabulary(formatted.sparkSession, tokenizer_path)
    turn_type = pa.struct(dict.fromkeys(Turn._fields, pa.string()))

    def decode(ids: np.ndarray) -> str:
        return _tokenizer(definition, template).decode(
            ids.tolist(), skip_special_tokens=False
        )

    def decode_row(ids: pa.ListScalar, mask: pa.ListScalar) -> tuple[list[Turn], str]:
        ids, mask = ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
        loss_spans = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        loss_texts = (
            template.unescape(decode(ids[start:end])) for start, end in loss_spans
        )
        return template.parse(decode(ids)), "".join(loss_texts)

    def decode_batch(ids: pa.Array, masks: pa.Array) -> pa.Array:
        row_type = pa.struct({"turns": pa.list_(turn_type), "loss_text": pa.string()})
        return pa.array(list(map(decode_row, ids, masks)), row_type)

    schema = "turns array<struct<role string, text string>>, loss_text string"
    decoded = arrow_udf(decode_batch, schema)("ids", "loss_mask")
    return formatted.withColumns(
        {"turns": decoded["turns"], "loss_text": decoded["loss_text"]}
    )


def _to_span_array(spans: list[tuple[int, int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(spans), np.int64).reshape(-1, 2)


def _batch_by_size[T](
    sized_items: Iterable[tuple[T, int]], target_size: int
) -> Iterator[list[T]]:
    """Group items into batches, flushing each once its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item, size in sized_items:
        batch.append(item)
        batch_size += size
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
