"""Test benchmark leak detection against a brute-force edit distance reference."""

import random
import tracemalloc

import pyarrow as pa
import pytest

from millrace.llm.decontamination import LeakSearch, _ItemIndex
from millrace.llm.edit_sketch import EditSketch
from tests.llm.corpora import make_edge_case_rows, corpus, make_text, table, words

BENCHMARK_SCHEMA = "item_id bigint, text string"

# Synthetic benchmark items of 14 to 61 words.
ITEMS = {item_id: words(7_000 + item_id, 14 + item_id) for item_id in range(48)}


def apply_random_edits(rng, item, n_edits):
    edited = list(item)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + 1] = rng.choice([[], ["other"], ["extra", edited[pos]]])
    return edited


def min_edit_distance(item_words, text_words):
    distances = [0] * (len(text_words) + 1)
    for item_word in item_words:
        previous = distances
        distances = [distances[0] + 1]
        for pos, text_word in enumerate(text_words):
            distances.append(
                min(
                    previous[pos] + (item_word != text_word),
                    previous[pos + 1] + 1,
                    distances[-1] + 1,
                )
            )
    return min(distances)


def test_finds_edited_items_at_target_recall_without_false_positives(spark):
    rng, texts = random.Random(1), {}
    for doc_id in range(480):
        item = ITEMS[doc_id % 48]
        n_edits = int(0.15 * len(item)) + (4 if doc_id >= 400 else 0)
        texts[doc_id] = (
            words(doc_id, doc_id % 9)
            + apply_random_edits(rng, item, n_edits)
            + words(doc_id + 1, doc_id % 5)
        )
    benchmark = table(
        spark,
        [(item_id, " ".join(tokens)) for item_id, tokens in ITEMS.items()],
        BENCHMARK_SCHEMA,
    )
    marked_df = LeakSearch().mark(
        corpus(spark, [(doc_id, " ".join(tokens)) for doc_id, tokens in texts.items()]),
        benchmark,
    )

    actual = {
        (row.doc_id, leak.item_id, leak.edit_distance)
        for row in marked_df.collect()
        for leak in row.leaks
    }
    distances = {
        (doc_id, doc_id % 48, min_edit_distance(ITEMS[doc_id % 48], tokens))
        for doc_id, tokens in texts.items()
    }
    expected = {
        match for match in distances if match[2] <= int(0.15 * len(ITEMS[match[1]]))
    }
    assert actual <= expected
    assert len(actual) >= 0.95 * len(expected)


@pytest.mark.parametrize(
    "index_bytes", [8 << 20, 1_500], ids=["one pass", "several passes"]
)
def test_flags_verbatim_items_regardless_of_formatting_but_not_edge_case_rows(
    spark, index_bytes
):
    first = " ".join(ITEMS[10])
    second = " ".join(ITEMS[20])
    long_item = words(8_000, 150)
    items = [
        (1, first),
        (1, first),
        (None, second),
        (3, " ".join(long_item)),
        (4, None),
        (5, " !"),
        (6, "Xylophone"),
    ]
    rows = [
        (0, first),
        (1, f"{make_text(1, 170_000)} ({first.upper().replace(' ', ',\n')}) {first}"),
        (2, f"{second} and a xylophone"),
        (3, " ".join(long_item[45:110])),
        (4, " ".join(ITEMS[10][:12])),
        (5, " ".join(ITEMS[10][12:])),
        *make_edge_case_rows(),
    ]
    marked_rows = (
        LeakSearch(index_bytes=index_bytes)
        .mark(corpus(spark, rows), table(spark, items, BENCHMARK_SCHEMA))
        .collect()
    )
    assert len(marked_rows) == len(rows) and {row.key for row in marked_rows} == {"key"}
    assert {
        row.doc_id: list(map(tuple, row.leaks)) for row in marked_rows if row.leaks
    } == {
        0: [(1, 0, 23)],
        1: [(1, 0, 170_023)],
        2: [(None, 0, 33), (6, 0, 36)],
        3: [(3, 0, 54)],
    }


def test_reports_all_duplicate_items_with_bounded_memory():
    item = " ".join(ITEMS[0][:6])
    index = _ItemIndex.build(
        pa.table({"item_id": range(1_000), "text": [item] * 1_000}),
        EditSketch(200),
        0.15,
    )
    tracemalloc.start()
    leaks = index.search(pa.array([item] * 60))["leaks"]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert leaks.value_lengths().to_pylist() == [1_000] * 60
    assert peak_bytes < 50 << 20


def test_empty_inputs_produce_no_leaks(spark):
    docs = corpus(spark, [(1, "some text")])
    benchmark = table(spark, [(1, "some text")], BENCHMARK_SCHEMA)
    assert LeakSearch().drop_leaks(docs, benchmark.limit(0)).collect() == docs.collect()
    assert LeakSearch().mark(docs.limit(0), benchmark).collect() == []
