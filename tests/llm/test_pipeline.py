"""Test that each pipeline stage processes the previous stage's output. The email is synthetic."""

from random import Random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from shelfcast.llm.vocabularies import vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    needs_tokenizers,
    random_text,
    create_documents_df,
    replace_random_words,
)

pytestmark = needs_tokenizers


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = Random(19)
    clean_texts = [random_text(rng, 80) for _ in range(100)]
    footer, body, pii_prefix = (
        random_text(rng, num_words) for num_words in (12, 80, 80)
    )
    expected_by_input = {
        **{text: text for text in clean_texts[1:]},
        f"{clean_texts[0]}\n{footer}": f"{clean_texts[0]}\n{footer}",
        f"{body}\n{footer}!": body,
        f"{pii_prefix} kim [at] example.com": f"{pii_prefix} [EMAIL]",
    }
    low_quality = random_text(rng, 80).replace(" ", "### ")
    duplicate = clean_texts[1]
    rewrapped = clean_texts[2].replace(" ", "\n", 40)
    texts = [*expected_by_input, low_quality, duplicate, rewrapped, *EDGE_CASE_TEXTS]
    rows = [(n, text, "en", "web") for n, text in enumerate(texts)]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    packed_ids = {}
    for segment in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        packed_ids.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    assert packed_ids == {
        n: [*tokenizer.encode(text).ids, 1]
        for n, text in enumerate(expected_by_input.values())
    }


def test_drops_near_duplicates_with_one_word_changed_per_line(spark, tmp_path):
    # The texts and their near-duplicates are synthetic.
    rng = Random(20)
    originals = [[random_text(rng, 10) for _ in range(8)] for _ in range(100)]
    near_duplicates = [
        [replace_random_words(rng, line, 1) for line in lines]
        for lines in originals[:10]
    ]
    rows = [
        (n, "\n".join(lines), "en", "web")
        for n, lines in enumerate(originals + near_duplicates)
    ]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    segments = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()
    assert {segment.doc_id for segment in segments} == set(range(100))


def test_empty_input_preserves_schema(spark):
    documents = create_documents_df(spark, []).selectExpr(
        "*", "0L AS n_chars", "1 AS removed_lines"
    )
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        result = stage(spark, documents, "")
        assert result.dtypes == documents.dtypes and result.isEmpty()
    assert pack(spark, documents, "").isEmpty()
