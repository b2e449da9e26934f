"""Test tree-reduction BPE against standard BPE and tiktoken."""

import base64
from hashlib import sha256
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import bpe
from shelfcast.llm.texts import WordCache
from shelfcast.llm.vocabularies import vocabulary_path
from tests.llm.corpora import needs_tokenizers, random_text

pytestmark = needs_tokenizers


@pytest.fixture(scope="module")
def ranks_path() -> str:
    return vocabulary_path("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def code(ranks_path) -> bpe.BytePairTokenizer:
    return bpe.BytePairTokenizer(Path(ranks_path).read_bytes())


@pytest.fixture(scope="module")
def ids_of(ranks_path):
    lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("ranks", **options).encode_ordinary


@settings(max_examples=500, deadline=None)
@given(parts=st.tuples(*[st.text("aeinst 0é", max_size=14).map(str.encode)] * 3))
def test_join_is_associative_and_matches_standard_bpe(code, parts):
    a, b, c = map(code.merge, parts)
    expected = code.merge(b"".join(parts))
    assert code.join(code.join(a, b), c) == code.join(a, code.join(b, c)) == expected


@settings(max_examples=500, deadline=None)
@given(texts=st.lists(st.text("aSst'l 1\n\t.é語😀\xa0\x85\x1c 　\x7f"), min_size=1))
def test_chunked_encoding_matches_tiktoken(code, ids_of, texts):
    assert code.encode(pa.array(texts)).to_pylist() == list(map(ids_of, texts))


def test_word_cache_eviction_preserves_token_ids(code, ids_of, monkeypatch):
    monkeypatch.setattr(WordCache, "CAPACITY_BYTES", 2000)
    for seed in range(5):
        text = random_text(Random(seed), 500, "abc")
        assert code.encode(pa.array([text])).to_pylist() == [ids_of(text)]


def test_decode_handles_nulls(code):
    ids = pa.array([None, [], [64, None], [64]], pa.list_(pa.int32()))
    assert code.decode(ids).to_pylist() == [b"", b"", None, b"a"]
