"""Test sequence packing against a local round-robin simulation and the reference tokenizer."""

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm import jobs, packing
from shelfcast.llm.vocabularies import vocabulary_path
from tests.llm.corpora import needs_tokenizers, create_documents_df

pytestmark = needs_tokenizers


@pytest.fixture(scope="module")
def path() -> str:
    return vocabulary_path("word_bpe_49k.json")


def reference_encoder(path: str):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_lossless_full_windows(
    segments: list, texts: dict, path: str, window_size: int
) -> None:
    encode = reference_encoder(path)
    ids = defaultdict(list)
    seq_lengths = Counter()
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert (segment.start, segment.offset) == (
            len(ids[segment.doc_id]),
            seq_lengths[segment.sequence_id],
        )
        ids[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()
        seq_lengths[segment.sequence_id] += segment.length
    assert ids == {doc_id: [*encode(text), 1] for doc_id, text in texts.items()}
    assert all(segment.doc_tokens == len(ids[segment.doc_id]) for segment in segments)
    assert [seq_lengths[n] for n in range(len(seq_lengths) - 1)] == [window_size] * (
        len(seq_lengths) - 1
    )


@given(
    st.lists(st.tuples(st.integers(1, 60), st.integers(1, 80)), min_size=1),
    st.integers(0, 3),
)
def test_closed_form_matches_deficit_round_robin_simulation(queues, packet_bits):
    totals, quantum_eighths = np.array(queues).T
    packet_size = 2**packet_bits
    sent = Counter()
    deficits = Counter()
    served = []
    while len(served) < totals.sum():
        for queue, total in enumerate(totals):
            deficits[queue] += quantum_eighths[queue] / 8
            while deficits[queue] >= packet_size and sent[queue] < total:
                offsets = range(sent[queue], min(sent[queue] + packet_size, total))
                served += ((offset, queue) for offset in offsets)
                sent[queue] += packet_size
                deficits[queue] -= packet_size
    round_robin = packing.DeficitRoundRobin(totals, quantum_eighths / 8, packet_size)
    assert round_robin.position_of(*np.array(served).T).tolist() == list(
        range(len(served))
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoder_matches_reference_tokenizer(name):
    with open(vocabulary_path(name), "rb") as file:
        encoder = packing._Encoder(file.read())
        reference_encode = reference_encoder(file.name)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.text("aJIsSl' 1\n\t.,ÉΣ😀\xa0\x1čְ̇"), min_size=1))
    def assert_ids_match(texts):
        assert encoder.encode(pa.array(texts)).to_pylist() == list(
            map(reference_encode, texts)
        )

    assert_ids_match()


def test_packs_sample_corpus_losslessly(spark, small_shop, path):
    documents = jobs.read_corpus(spark, small_shop)
    segments = jobs.pack_corpus(documents).collect()
    assert_lossless_full_windows(
        segments, dict(documents.select("doc_id", "text").collect()), path, 2048
    )
    assert all(segment.ids_crc32 == zlib.crc32(segment.ids) for segment in segments)


def test_duplicate_rows_are_assembled_and_padded(spark, path):
    segments = packing.pack_documents(
        create_documents_df(spark, [(1, "a a")] * 2), path, 1, packing.MixtureConfig(4)
    )
    sequences = sorted(
        packing.assemble_sequences(segments, pad_id=7, window=4).collect()
    )
    (a_id,) = reference_encoder(path)("a")
    assert [
        (np.frombuffer(row.ids, "<u4").tolist(), *row[2:]) for row in sequences
    ] == [
        ([a_id, a_id, 1, a_id], [0, 3], 4),
        ([a_id, 1, 7, 7], [0], 2),
    ]


def test_empty_input(spark):
    assert jobs.pack_corpus(create_documents_df(spark, [])).isEmpty()
