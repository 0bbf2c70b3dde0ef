"""Test the loser tree merge against sorted(), and substring deduplication against brute-force window counts."""

import os
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.loser_tree import merge_runs
from millrace.llm.substring_dedup import SubstringDedup
from tests.llm.corpora import make_edge_case_rows, corpus, make_text


def common_prefix_lengths(strings):
    return [len(os.path.commonprefix(pair)) for pair in zip([b"", *strings], strings)]


def reference_substring_dedup(rows, window):
    encoded = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        data[pos : pos + window]
        for data in encoded
        for pos in range(len(data) - window + 1)
    )
    for row, data in zip(rows, encoded):
        spans = []
        for pos in (
            pos
            for pos in range(len(data) - window + 1)
            if window_counts[data[pos : pos + window]] > 1
        ):
            spans.append(
                (spans.pop()[0] if spans and spans[-1][1] >= pos else pos, pos + window)
            )
        offsets = [0, *(offset for span in spans for offset in span), len(data)]
        kept_bytes = b"".join(
            data[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )
        yield row[0], tuple(spans), kept_bytes, row[1] and kept_bytes.decode(
            errors="ignore"
        )


def assert_removes_all_repeats(spark, dedup, rows):
    result = dedup.remove(corpus(spark, rows)).collect()
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept_bytes), row.text)
        for row in result
    )
    assert actual == Counter(reference_substring_dedup(rows, dedup.window))
    assert all((row.key, row.spans) == ("key", "spans") for row in result)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("ab\x00", max_size=6).map(str.encode), min_size=1).map(sorted),
        max_size=9,
    )
)
def test_merge_runs_sorts_strings_and_updates_lcp_array(runs):
    strings = [string for run in runs for string in run]
    lcp = [length for run in runs for length in common_prefix_lengths(run)]
    order = merge_runs(strings, lcp, list(map(len, runs)))
    assert [strings[i] for i in order] == sorted(strings)
    assert [lcp[i] for i in order] == common_prefix_lengths(sorted(strings))


def test_merge_runs_skips_known_common_prefixes():
    reads = []

    class TrackedBytes(bytes):
        def __getitem__(self, index):
            reads.append(index)
            return super().__getitem__(index)

    runs = [[b"x" * 100 + bytes([4 * i + run]) for i in range(50)] for run in range(4)]
    lcp = [length for run in runs for length in common_prefix_lengths(run)]
    merge_runs([TrackedBytes(string) for run in runs for string in run], lcp, [50] * 4)
    # Only the three initial comparisons between the run heads start at offset 0.
    assert reads.count(0) == 2 * 3


def test_removes_only_duplicate_passages_of_at_least_200_bytes(spark, either_plan):
    passage = make_text(1, 120).replace("é", "e")
    rows = [
        *(
            (length, f"{length}<{passage[length : 2 * length]}>{length}")
            for length in (198, 199, 200, 201)
        ),
        (1, f"{make_text(2, 90)} {passage}"),
        (2, f"{make_text(3, 60)} | {make_text(4, 5)} {make_text(3, 60)}"),
        *((3, "z" * 200), (4, "y" * 201), (5, "abc" * 30_000)),
        *((6, make_text(5, 40) + "é"), (7, make_text(5, 40) + "è")),
        *(
            (8, make_text(6, 30)[:150]),
            (9, make_text(6, 50)[150:300]),
            (10, make_text(6, 50)),
        ),
        *make_edge_case_rows(),
    ]
    assert_removes_all_repeats(spark, SubstringDedup(), rows)


@pytest.mark.parametrize(
    "dedup",
    [
        SubstringDedup(16, 9, task_entries=2_000),
        SubstringDedup(15, 3, task_entries=700, fan_out=4),
    ],
    ids=["one level", "crowded starts in several levels"],
)
def test_finds_all_repeats_in_random_binary_alphabet_texts(spark, dedup):
    rng = random.Random(5)
    rows = [
        (doc_id, "".join(rng.choices("a\x00", k=rng.randrange(300))))
        for doc_id in range(80)
    ]
    assert_removes_all_repeats(spark, dedup, rows + rows[:3])


def test_empty_input_produces_no_rows(spark):
    assert_removes_all_repeats(spark, SubstringDedup(), [])
