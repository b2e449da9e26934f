"""Round-trip tests for chat formatting. All conversations are synthetic."""

from hashlib import sha256

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm import chat, jobs
from shelfcast.llm.vocabularies import vocabulary_path
from tests.llm.corpora import needs_tokenizers

pytestmark = needs_tokenizers

TEMPLATE = chat.ChatTemplate()
SCHEMA = "conv_id long, turn long, role string, text string"
CONTROLS = [*TEMPLATE.markers, *TEMPLATE.reserved]
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*CONTROLS, *"<[\\ a", "|end|>", "/s>", "INST]"])
).map("".join)


@given(st.lists(st.builds(chat.Turn, ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS)))
def test_escaping_round_trips_and_leaves_no_control_tokens(turns):
    assert TEMPLATE.parse(TEMPLATE.render(turns)[0]) == turns
    assert not any(
        control in TEMPLATE.escape(text) for _, text in turns for control in CONTROLS
    )


def test_ordinary_text_is_not_escaped():
    assert TEMPLATE.escape(r"a\n <b> [\x] </s>") == r"a\n <b> [\x] <\/s>"


def test_overlap_mask_matches_brute_force():
    rng = np.random.default_rng(14)
    boundaries = np.unique(rng.integers(500, size=200))
    char_offsets = np.column_stack([boundaries[:-1], boundaries[1:]])
    token_offsets = np.repeat(
        char_offsets, rng.integers(1, 3, len(char_offsets)), axis=0
    )
    spans = np.sort(rng.choice(500, 30, replace=False)).reshape(-1, 2)
    expected = [
        any(a < end and start < b for start, end in spans) for a, b in token_offsets
    ]
    assert chat.overlap_mask(token_offsets, spans).tolist() == expected


def test_chunked_conversation_matches_unchunked_output(spark):
    rows = [(1, n, ("user", "assistant")[n % 2], f" turn {n} \n") for n in range(200)]
    turns = spark.createDataFrame(rows, SCHEMA)
    tokenizer_path = vocabulary_path("byte_bpe_50k.json")
    (expected,) = chat.format_conversations(turns, tokenizer_path).collect()
    parts = chat.format_conversations(
        turns, tokenizer_path, section_turns=50, part_chars=300
    ).collect()
    assert len({part.section for part in parts}) == 4 < len(parts)
    for column in ("formatted", "ids", "loss_mask"):
        assert [item for part in sorted(parts) for item in part[column]] == list(
            expected[column]
        )


def test_empty_input(spark):
    assert jobs.audit_chat_format(spark.createDataFrame([], SCHEMA)).isEmpty()
