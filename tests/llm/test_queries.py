"""Test the corpus queries on the sample tables against SQL, pure Python references and ground-truth labels."""

import hashlib
import zlib
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest

from millrace.llm import queries, sql
from millrace.sources.tables import table_path
from tests.llm.test_substring_dedup import reference_substring_dedup
from tests.support import assert_rows_equal, run_duckdb, run_actions_concurrently

pytestmark = pytest.mark.slow

QUERIES = (
    queries.quality_verdicts,
    queries.near_duplicate_classes,
    queries.source_mix,
    queries.toxicity_scores,
    queries.benchmark_leaks,
    queries.line_dedup,
    queries.repeated_passages,
    queries.license_labels,
    queries.language_predictions,
)


@pytest.fixture(scope="module")
def result_of(spark, tables):
    def run_query(query):
        return sorted(query(spark, tables).collect())

    futures = run_actions_concurrently(
        {query: partial(run_query, query) for query in QUERIES}
    )
    return lambda query: futures[query].result()


@pytest.fixture(scope="module")
def column_of(tables):
    def read_column(table_name, column):
        arrow_table = pq.read_table(table_path(tables, table_name))
        return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))

    return read_column


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_returns_one_row_per_document(result_of, column_of, query):
    assert [row.doc_id for row in result_of(query)] == sorted(
        column_of("documents", "text")
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.line_dedup, sql.LINE_DEDUP),
        (queries.quality_verdicts, sql.TEXT_COUNTS),
        (queries.license_labels, sql.LICENSE_FAMILY_MENTIONS),
    ],
    ids=["lines", "counts", "licences"],
)
def test_exact_columns_match_reference_sql(result_of, tables, query, statement):
    expected = run_duckdb(
        tables,
        f"CREATE VIEW documents AS FROM '{table_path(tables, 'documents')}'; {statement}",
    )
    assert_rows_equal(
        [[row[name] for name in expected.columns] for row in result_of(query)],
        expected.fetchall(),
    )


def test_passage_digests_match_reference(result_of, column_of):
    texts = column_of("documents", "text")
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes, _ in reference_substring_dedup(
            texts.items(), 200
        )
    ]
    assert_rows_equal(result_of(queries.repeated_passages), expected)


def test_contamination_flags_match_substring_search(result_of, column_of):
    items = [item.lower() for item in column_of("benchmark", "text").values()]
    texts = {
        doc_id: text.lower() for doc_id, text in column_of("documents", "text").items()
    }
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    assert (
        expected_ids
        and {
            row.doc_id for row in result_of(queries.benchmark_leaks) if row.contaminated
        }
        == expected_ids
    )


def test_exact_duplicates_share_a_class(result_of, column_of):
    texts = column_of("documents", "text")
    classes = {
        (texts[row.doc_id], row.class_id)
        for row in result_of(queries.near_duplicate_classes)
    }
    assert (
        len({class_id for _, class_id in classes})
        < len(classes)
        == len(set(texts.values()))
    )


def test_mix_preserves_total_word_count(result_of):
    usage = result_of(queries.source_mix)
    assert sum(row.taken for row in usage) == pytest.approx(
        sum(row.size for row in usage), abs=10
    )


def test_quality_verdicts_agree_with_labels(result_of, column_of):
    labels = column_of("labels", "quality")
    labeled_rows = [
        row
        for row in result_of(queries.quality_verdicts)
        if row.doc_id in labels and not row.base_failed
    ]
    keep_rate = {
        label: np.mean(
            [row.kept for row in labeled_rows if labels[row.doc_id] == label]
        )
        for label in (0, 1)
    }
    assert keep_rate[1] >= 0.99 and keep_rate[0] <= 0.1


def test_held_out_toxicity_meets_recall_and_false_positive_targets(
    result_of, column_of
):
    labels = column_of("labels", "toxic")
    scored_rows = result_of(queries.toxicity_scores)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    held_out = [row for row in scored_rows if row.held_out and row.doc_id in labels]
    positive_rate = {
        label: np.mean(
            [row.predicted for row in held_out if labels[row.doc_id] == label]
        )
        for label in (0, 1)
    }
    assert positive_rate[1] >= 0.5 and positive_rate[0] <= 0.05


def test_held_out_language_predictions_meet_accuracy_target(result_of, column_of):
    languages = column_of("documents", "lang")
    predictions = result_of(queries.language_predictions)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    held_out = [row for row in predictions if row.held_out]
    assert (
        np.mean(
            [
                row.lang_pred == languages[row.doc_id] and not row.rejected
                for row in held_out
            ]
        )
        >= 0.97
    )
