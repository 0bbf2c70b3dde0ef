"""Test the perfect hash, and line deduplication against a dict-based reference with both lookup strategies."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from millrace.llm.line_dedup import LineIndex, remove_repeated_lines
from millrace.llm.perfect_hash import PerfectHash
from tests.llm.corpora import make_edge_case_rows, corpus, make_text

FOOTER = make_text(1, 12)
FOUR_TIMES = make_text(2, 12)
SHORT = "é" * 39
JUST_LONG = "é" * 40
ROWS = [
    *(
        (n, f"{make_text(100 + n, 9)}\n{FOOTER}\n{make_text(n % 7, 20)}\n{SHORT}\n")
        for n in range(40)
    ),
    *(
        (n, f"{FOUR_TIMES}\n{FOUR_TIMES}\n \t{FOOTER.encode().upper().decode()}\r")
        for n in range(40, 44)
    ),
    *((n, JUST_LONG) for n in (44, 45, None, 46, 46)),
    (47, f"{JUST_LONG.upper()}\n{FOOTER}\n{FOOTER}"),
    *make_edge_case_rows(),
]


def reference_line_dedup(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    ids_by_line = defaultdict(list)
    for doc_id, text, *_ in rows:
        for line_key in set(map(normalize, (text or "").split("\n"))):
            ids_by_line[line_key].append(-1 if doc_id is None else doc_id)
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            x
            for x in lines
            if len(normalize(x)) < 40
            or len(ids_by_line[normalize(x)]) < 5
            or max(ids_by_line[normalize(x)]) == doc_id
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


@pytest.mark.parametrize("count", [0, 1, 2, 63, 20_000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.random.default_rng(count).integers(0, 1 << 64, (count, 2), np.uint64)
    keys[: count // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.numbers(keys)) == list(range(count))
    assert perfect_hash.bits.nbytes + perfect_hash.ranks.nbytes <= 0.7 * count + 100


def test_line_dedup_matches_reference(spark, either_plan):
    docs = corpus(spark, ROWS)
    index = LineIndex.build(docs, shard_lines=8)
    result = index.remove_from(docs).collect()
    assert index.shards.rows > 1
    assert Counter(
        (r.doc_id, r.text, r.n_lines, r.n_dropped) for r in result
    ) == Counter(reference_line_dedup(ROWS))
    assert {(row.owner, row["a.b"]) for row in result} == {("owner", "a.b")}


def test_empty_input_produces_no_rows(spark):
    assert remove_repeated_lines(corpus(spark, [])).collect() == []
