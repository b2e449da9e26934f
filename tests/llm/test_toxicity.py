"""Tests for the toxicity grammar and supervised training. All abusive sentences are synthetic."""

from random import Random

import pytest

from shelfcast.llm import jobs
from shelfcast.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from shelfcast.llm.transducers import Arc, WeightedTransducer
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, create_documents_df

CLAUSE_WEIGHTS = {
    "Take out the trash.": 1,
    "You are an idiot.": 2.5,
    "You’re a total idiot!": 3.75,
    "You are not an idiot.": 0.25,
    "It is not late, you idiot.": 2.5,
    "I am not rude but you are a moron.": 2.5,
    "Do not go. You idiot.": 2.5,
    "They said you are an idiot.": 0.375,
    'The word "idiot" is rude.': 0.15,
    "I will kill you.": 3,
    "I will never hurt you.": 0.3,
    "Kill the process.": 0,
    "fine words " * 100_000 + "you loser": 2.5,
    **dict.fromkeys(EDGE_CASE_TEXTS, 0),
}


def test_composition_matches_sequential_application():
    parity = WeightedTransducer.from_rule(
        range(2), 0, lambda s, x: Arc(s ^ x, s ^ x, 1.0 + x)
    )
    delay = WeightedTransducer.from_rule(range(2), 0, lambda s, x: Arc(x, s, 3.0 - s))
    symbols = Random(11).choices(range(2), k=50)
    inner = list(parity.path(symbols))
    outer = delay.path(arc.output for arc in inner)
    expected = [
        (second.output, first.weight * second.weight)
        for first, second in zip(inner, outer)
    ]
    assert [arc[1:] for arc in parity.compose(delay).path(symbols)] == expected


def test_scores_toxicity_at_clause_level(spark):
    rows = [(None, text) for text in CLAUSE_WEIGHTS] * 2
    scored_rows = score_toxicity(create_documents_df(spark, rows)).collect()
    assert len(scored_rows) == 2 * len(CLAUSE_WEIGHTS)
    for row in scored_rows:
        assert row.clause_weight == pytest.approx(CLAUSE_WEIGHTS[row.text]), row.text
        assert 0 < row.score < 1 and (row.score >= 0.5) == (row.clause_weight >= 2)


def test_learned_stem_generalizes_to_unseen_word_forms(spark):
    rng = Random(12)

    def make_text(is_toxic: bool) -> str:
        return (
            random_text(rng, 40)
            + f" grumb{random_text(rng, 1)} x grumb{random_text(rng, 1)}" * is_toxic
        )

    documents_df = create_documents_df(
        spark, [*((n, make_text(n % 8 == 0)) for n in range(160)), (160, None)]
    )
    labels_df = spark.range(170).selectExpr(
        "id AS doc_id", "if(id = 3, NULL, int(id % 8 = 0)) toxic"
    )
    model = fit_toxicity_model(documents_df, labels_df, max_examples=150)
    assert model.insults == (("grumb*", 100),)
    scored_df = score_toxicity(
        create_documents_df(spark, [(0, make_text(False)), (1, make_text(True))]), model
    )
    assert [row.score > 0.5 for row in scored_df.orderBy("doc_id").collect()] == [
        False,
        True,
    ]


def test_accuracy_and_recall_on_held_out_labels(spark, corpus):
    labels_df = jobs.read_corpus(spark, corpus, "labels")
    held_out_pdf = (
        jobs.toxicity_scores(spark, corpus)
        .join(labels_df, "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert (held_out_pdf.predicted == held_out_pdf.toxic).mean() > 0.96
    assert held_out_pdf[held_out_pdf.toxic == 1].predicted.mean() > 0.8


def test_handles_empty_tables(spark):
    empty_df = create_documents_df(spark, [])
    assert (
        fit_toxicity_model(empty_df, empty_df.selectExpr("doc_id", "1 toxic"))
        == ToxicityModel()
    )
    assert score_toxicity(empty_df).isEmpty()


def test_quotations_span_sentences_and_end_at_closing_quote(spark):
    targeted_weight, quoted_weight = 2.5, 2.5 * 0.15
    weights = {
        'It read "Hello. You are an idiot. Goodbye."': quoted_weight,
        'It read "Hello." You are an idiot.': targeted_weight,
        'A 5" nail and you are an idiot.': targeted_weight,
        "You are an idiot.": targeted_weight,
        "“You idiot. You idiot.” You idiot.": 2 * quoted_weight + targeted_weight,
    }
    scored_df = score_toxicity(create_documents_df(spark, enumerate(weights))).orderBy(
        "doc_id"
    )
    assert [row.clause_weight for row in scored_df.collect()] == pytest.approx(
        list(weights.values())
    )
