"""Test language identification on held-out and synthetic texts."""

from random import Random

import numpy as np

from shelfcast.llm import jobs
from shelfcast.llm.language import fit_language_model, identify_languages
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, create_documents_df


def test_accuracy_on_held_out_documents(spark, corpus):
    labels = jobs.read_corpus(spark, corpus).select("doc_id", "lang")
    predictions = jobs.languages(spark, corpus).join(labels, "doc_id").toPandas()
    held_out = predictions[predictions.held_out]
    assert 0.2 < len(held_out) / len(predictions) < 0.3
    assert (held_out.lang == held_out.lang_pred).mean() > 0.98
    assert held_out.rejected.mean() < 0.05 and predictions.score.between(0, 1).all()


def test_identifies_multi_script_language_and_rejects_unknown_language(spark):
    rng = Random(6)
    alphabets = [
        ("two", "abcdefg"),
        ("two", "абвгдеж"),
        ("one", "efghijk"),
        (None, "αβγδεζη"),
    ]
    examples = [
        (0, random_text(rng, 80, alphabet), lang) for lang, alphabet in alphabets * 60
    ]
    examples += [(None, None, "one"), (1, "123", "digits")]
    model = fit_language_model(
        create_documents_df(spark, examples), examples_per_language=50
    )
    assert set(model.languages) == {"one", "two"} and model.languages.count("two") > 1
    np.testing.assert_allclose(np.linalg.norm(model.centroids, axis=0), 1, rtol=1e-5)

    mixed_text = (
        random_text(rng, 50, "efghijk") + " " + random_text(rng, 100_000, "абвгдеж")
    )
    texts = [
        *(random_text(rng, 200, alphabet) for _, alphabet in alphabets),
        mixed_text,
        *EDGE_CASE_TEXTS,
    ]
    predictions = (
        identify_languages(create_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions[:3] + predictions[4:5]] == [
        "two",
        "two",
        "one",
        "two",
    ]
    assert [row.rejected for row in predictions[:4]] == [False, False, False, True]
    for row in predictions:
        assert (row.lang_pred == "und") != any(map(str.isalpha, row.text or ""))
        assert 0 <= row.score <= 1 and row.node == "extra"
