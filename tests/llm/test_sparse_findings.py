"""Test that the Bloom filter plan for matches too large to broadcast returns the same rows as the broadcast plan."""

from collections import Counter

import pytest

from millrace.llm.jaccard_join import JaccardJoin
from millrace.llm.line_dedup import remove_repeated_lines
from millrace.llm.substring_dedup import SubstringDedup
from millrace.workspace import BROADCAST_BYTES
from tests.llm.corpora import make_edge_case_rows, corpus, make_text
from tests.support import get_executed_plan, collect_rows, settings

# Eight groups of five near-duplicates that share two lines, plus unrelated texts.
ROWS = [
    *(
        (
            doc_id,
            f"{make_text(doc_id % 8, 60)}\n{make_text(doc_id % 8 + 8, 60)}\nend {doc_id}",
        )
        for doc_id in range(40)
    ),
    *((doc_id, make_text(doc_id, 60)) for doc_id in range(40, 100)),
    *make_edge_case_rows(),
]


@pytest.mark.parametrize(
    "dedup",
    [remove_repeated_lines, SubstringDedup().remove, JaccardJoin().keep_one],
    ids=["lines", "passages", "documents"],
)
def test_bloom_filter_plan_returns_same_rows_as_broadcast_plan(spark, dedup):
    docs = corpus(spark, ROWS)
    broadcast_df = dedup(docs)
    with settings(spark, {BROADCAST_BYTES: "300"}):
        bloom_df = dedup(docs)
    assert "_bits" in get_executed_plan(bloom_df) and "_bits" not in get_executed_plan(
        broadcast_df
    )
    assert bloom_df.columns == broadcast_df.columns
    assert Counter(map(repr, collect_rows(bloom_df))) == Counter(
        map(repr, collect_rows(broadcast_df))
    )
