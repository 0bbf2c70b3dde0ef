"""Test each stage of the corpus pipeline on the output of the previous stage."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_rows,
    corpus,
    make_text,
    table,
)

# A synthetic footer, benchmark item and low-quality text.
FOOTER = make_text(700, 12)
ITEM = make_text(701, 30)
JUNK = make_text(702, 90).replace(" ", "$$$ ")
ROWS = [
    *(
        (doc_id, make_text(doc_id, 60 + doc_id), "en", "ab"[doc_id % 2])
        for doc_id in range(50)
    ),
    *((doc_id, f"{make_text(doc_id, 80)}\n{FOOTER}") for doc_id in range(50, 56)),
    (60, f"{JUNK}\n{FOOTER}"),
    (61, make_text(3, 63) + " more"),
    (62, f"{make_text(703, 70)} {ITEM} {make_text(704, 20)}"),
    *make_edge_case_rows(),
]


def write_data_dir(spark, data_dir, rows):
    docs = corpus(spark, rows).withColumn("n_chars", F.length("text").cast("bigint"))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, [(1, ITEM)], "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory):
    data_dir = write_data_dir(spark, tmp_path_factory.mktemp("corpus"), ROWS)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        results[name] = docs.collect()
    return results


def ids(rows):
    return Counter(row[0] for row in rows)


def test_each_filter_drops_only_expected_documents(after):
    assert ids(ROWS) - ids(after["quality_rules"]) == Counter(
        [60, 9000, 9001, 9002, 9007, None]
    )
    assert ids(after["line_dedup"]) == ids(after["quality_rules"])
    assert ids(after["line_dedup"]) - ids(after["near_duplicates"]) == Counter(
        [61, 9004]
    )
    assert ids(after["near_duplicates"]) - ids(after["decontamination"]) == Counter(
        [62]
    )


def test_boilerplate_is_kept_only_in_last_document_passing_quality_rules(after):
    assert [row.doc_id for row in after["line_dedup"] if FOOTER in row.text] == [55]
    assert all(row.n_chars == len(row.text) for row in after["line_dedup"])


def test_preserves_extra_columns_with_conflicting_names(after):
    for row in after["decontamination"]:
        assert list(row.asDict()) == [
            "doc_id",
            "text",
            "lang",
            "source",
            *CONFLICTING_COLUMN_NAMES,
            "n_chars",
        ]
        assert row[4:-1] == CONFLICTING_COLUMN_NAMES


def test_mix_samples_filtered_documents_and_preserves_word_count(after):
    filtered_rows = after["decontamination"]
    mixed_rows = after["source_mix"]
    assert {row.doc_id for row in mixed_rows} <= set(ids(filtered_rows))
    word_counts = [
        sum(len(row.text.split()) for row in rows)
        for rows in (filtered_rows, mixed_rows)
    ]
    assert word_counts[1] == pytest.approx(word_counts[0], abs=2)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).collect() == []
    )
