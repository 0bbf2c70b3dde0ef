"""Test held-out accuracy and rejection on synthetic languages, one of which uses two scripts."""

import pytest
from pyspark.sql import functions as F

from millrace.llm.language_id import LanguageModel
from millrace.llm.sampling import sample_per_group, limit_bytes_per_group
from tests.llm.corpora import make_edge_case_rows, corpus, make_text

STYLES = [
    ("en", "ka lo mi ren tu sa ve nor pi dé qua el ost bri un wa"),
    ("xa", "zhy grz szcz prz wol ych ów cie dzi ść"),
    ("xa", "жи гр ща пр вол их ов че дзи сть"),
    ("xb", "の は です 日本 語 を に た"),
]


def sample(doc_ids):
    styles = ((doc_id, *STYLES[doc_id % 4]) for doc_id in doc_ids)
    return [
        (doc_id, make_text(doc_id, 4 + doc_id % 90, syllables.split()), lang)
        for doc_id, lang, syllables in styles
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [*sample(range(240)), *make_edge_case_rows(), (1, "12 34", "digits")]
    return LanguageModel.fit(corpus(spark, rows), sample_texts=50)


def test_classifies_held_out_texts_regardless_of_input_labels(spark, model):
    rows = sample(range(1_000, 1_200))
    predictions = model.predict(
        corpus(spark, [(doc_id, text.upper(), "wrong") for doc_id, text, _ in rows])
    ).collect()
    assert {row.doc_id: row.lang_pred for row in predictions} == {
        doc_id: lang for doc_id, _, lang in rows
    }
    assert all(0 < row.score <= 1 and not row.rejected for row in predictions)


def test_unknown_language_gets_nearest_label_but_is_rejected(spark, model):
    (row,) = model.predict(
        corpus(spark, [(1, make_text(1, 80, "αβ γο δε λι μα νου".split()))])
    ).collect()
    assert row.rejected and row.lang_pred in {"en", "xa", "xb"}


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*make_edge_case_rows(), (1, "12 — 3.5 € ́"), (2, "é")]
    predictions = model.predict(corpus(spark, rows)).collect()
    assert len(predictions) == len(rows)
    assert all(
        (row.lang_pred == "und") != any(map(str.isalpha, row.text or ""))
        for row in predictions
    )
    assert {
        (row.score, row.rejected) for row in predictions if row.lang_pred == "und"
    } == {(0, True)}
    assert [row.lang_pred for row in predictions if row.doc_id == 9006] == ["en"]


def test_fit_and_predict_handle_empty_input(spark, model):
    empty_df = corpus(spark, [])
    assert (
        LanguageModel.fit(empty_df)
        .predict(corpus(spark, [(1, "text")]))
        .first()
        .lang_pred
        == "und"
    )
    assert model.predict(empty_df).collect() == []


def test_duplicates_do_not_reduce_sample_size(spark):
    docs = corpus(
        spark, [(doc_id, make_text(min(doc_id, 30), 5)) for doc_id in range(5_000)]
    )
    assert (
        len(
            {
                row.text
                for row in sample_per_group(docs, "lang", F.col("text"), 20).collect()
            }
        )
        == 20
    )


def test_sampling_respects_limits_and_is_independent_of_partitioning(spark):
    docs = corpus(
        spark,
        [(doc_id, "x" * 10, "rare" if doc_id < 3 else None) for doc_id in range(500)],
    )
    first_df, second_df = (
        sample_per_group(df, "lang", F.col("doc_id"), 20)
        for df in (docs, docs.repartition(5))
    )
    assert len(sampled_ids := {row.doc_id for row in first_df.collect()}) == 23
    assert (
        len(
            capped_ids := {
                row.doc_id
                for row in limit_bytes_per_group(second_df, "lang", 55).collect()
            }
        )
        == 8
    )
    assert capped_ids < sampled_ids
