"""Tests for the toxicity model's gradients and held-out scores. The toxic terms are made-up words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm.blocks import TextBlock
from millrace.llm.recurrent import forward, init_weights
from millrace.llm.toxicity import ToxicityModel, ToxicitySettings
from millrace.llm.word_inputs import Lexicon
from tests.llm.corpora import make_edge_case_rows, corpus, make_text, table, words

LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_text_with_phrase(seed, phrase):
    tokens = words(seed, 10 + seed % 50)
    tokens.insert(random.Random(seed).randrange(len(tokens)), phrase)
    return " ".join(tokens)


def train_and_score(spark, text_fn, test_rows, settings=ToxicitySettings()):
    """Train on 300 texts (every third one toxic) plus edge-case rows and labels, then score ``test_rows``."""
    docs = corpus(
        spark,
        [
            *((doc_id, text_fn(doc_id)) for doc_id in range(300)),
            *make_edge_case_rows()[:-3],
        ],
    )
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(300)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (9000, 1),
    ]
    return (
        ToxicityModel.fit(docs, table(spark, labels, LABEL_SCHEMA), settings)
        .score(corpus(spark, test_rows))
        .collect()
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, value.shape)
        for name, value in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    mask = np.arange(5)[:, None] < [5, 1, 3, 4]
    d_outputs = rng.normal(size=4)
    gradients, d_inputs = forward(weights, inputs, mask, taped=True)[1](d_outputs)
    baseline = forward(weights, inputs, mask)[0] @ d_outputs
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-6
            perturbed = forward(weights, inputs, mask)[0] @ d_outputs
            values[index] -= 1e-6
            assert (perturbed - baseline) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_lexicon_evidence_favors_short_texts_and_repeated_terms_and_is_leave_one_out():
    toxic = [
        "zib",
        "zib",
        "vex vex vex",
        "vex vex vex",
        "juf juf juf",
        f"mog {make_text(1, 500)}",
        f"mog {make_text(2, 500)}",
    ]
    tokens = TextBlock.of(
        pa.array(toxic + [make_text(seed, 300) for seed in range(3, 40)])
    ).alphanumeric_words()
    lexicon, leave_one_out = Lexicon.learn(
        tokens, np.arange(len(tokens.counts)) < len(toxic)
    )
    repeated, short, long, single_doc, unseen = lexicon.inputs(
        TextBlock.of(pa.array(["vex", "zib", "mog", "juf", "zzz"]))
    ).evidence[:, 0]
    assert repeated > short > long > unseen == 0
    assert single_doc > 0 and not leave_one_out[tokens.owners == 4].any()
    assert 0 < leave_one_out[0, 0] < short


def test_detects_toxic_terms_at_any_position_and_in_unseen_variants(spark):
    def make_doc_text(doc_id):
        return make_text_with_phrase(
            doc_id, "zorglub" + "aeiou"[doc_id % 5] if doc_id % 3 == 0 else "friend"
        )

    test_rows = [(doc_id, make_doc_text(doc_id)) for doc_id in range(300, 400)]
    test_rows += [
        (402, f"{make_text(1, 170_000)} Zorgluba!"),
        (405, "ZORGLUBISH"),
        *make_edge_case_rows(9_001),
    ]
    scored = train_and_score(spark, make_doc_text, test_rows)
    by_id = {row.doc_id: row for row in scored}
    assert len(scored) == len(test_rows) and all(0 <= row.score <= 1 for row in scored)
    assert {row.doc_id for row in scored if row.score >= 0.5} == set(range(300, 406, 3))
    assert by_id[402].worst_word > 170_000 - 32
    assert [
        (by_id[doc_id].score, by_id[doc_id].worst_word) for doc_id in (9001, 9002, 9003)
    ] == [(0, None)] * 3


def test_learns_word_order(spark):
    def make_doc_text(doc_id):
        return f"{make_text(doc_id, doc_id % 7)} {'you blorp' if doc_id % 3 == 0 else 'blorp you'} {make_text(doc_id + 1, 4)}"

    scored = train_and_score(
        spark,
        make_doc_text,
        [(doc_id, make_doc_text(doc_id)) for doc_id in range(300, 400)],
    )
    assert (
        np.mean([(row.score >= 0.5) == (row.doc_id % 3 == 0) for row in scored]) >= 0.95
    )


def test_scores_are_constant_with_fewer_than_two_classes(spark):
    docs = corpus(spark, [(1, "some text"), (2, None)])
    single_class_model = ToxicityModel.fit(docs, table(spark, [(1, 1)], LABEL_SCHEMA))
    assert [row.score for row in single_class_model.score(docs).collect()] == [1, 1]
    empty_model = ToxicityModel.fit(docs.limit(0), table(spark, [], LABEL_SCHEMA))
    assert [row.score for row in empty_model.score(docs).collect()] == [0, 0]
    assert empty_model.score(docs.limit(0)).collect() == []
