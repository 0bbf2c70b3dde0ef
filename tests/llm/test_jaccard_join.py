"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import jaccard_join
from millrace.llm.components import connected_components
from millrace.llm.jaccard_join import JaccardJoin
from millrace.llm.minhash import Banding, GramSets
from tests.llm.corpora import make_edge_case_rows, corpus, make_text, table, words
from tests.support import collect_rows


def apply_random_edits(seed, base_words, n_edits):
    rng = random.Random(seed)
    edited = list(base_words)
    for pos in rng.sample(range(len(base_words)), n_edits):
        edited[pos] = f"edit{seed}"
    return " ".join(edited)


TEXTS = [
    *(make_text(seed, 50) for seed in range(20)),
    # A cluster with a dense core and sparse periphery, a chain with dissimilar ends, and a pair at exactly 0.8 Jaccard.
    *(apply_random_edits(seed, words(30, 200), 1 + seed % 5) for seed in range(70)),
    *(" ".join(words(31, 400)[start : start + 150]) for start in range(0, 240, 12)),
    *(make_text(32, count) for count in (44, 54, 68)),
    # Texts dominated by a shared passage. Only those with a short unique suffix are linked.
    *(
        f"{make_text(33, 70)} {make_text(100 + seed, 2 + seed // 2)}"
        for seed in range(60)
    ),
    *[apply_random_edits(0, words(30, 200), 1)] * 5,
    *(make_text(0, 50).upper().replace(" ", "\n "), "one two", "One  two", "two one"),
]
ROWS = [*enumerate(TEXTS), *make_edge_case_rows()]


def cluster_by_brute_force(rows):
    tokenized = [
        [word.decode().lower() for word in (row[1] or "").encode().split()]
        for row in rows
    ]
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        for tokens in tokenized
    ]
    adjacency = np.array(
        [
            [5 * len(a & b) >= 4 * (len(a) + len(b) - len(a & b)) for b in shingle_sets]
            for a in shingle_sets
        ]
    )
    reachability = np.linalg.matrix_power(adjacency, len(rows))
    for row, links, members in zip(rows, adjacency, reachability):
        member_ids = [
            other[0]
            for other, is_member in zip(rows, members)
            if is_member and other[0] is not None
        ]
        yield row[0], min(member_ids, default=None), int(members.sum()), int(
            links.sum()
        ) - 1


def test_classes_and_links_match_brute_force(spark, either_plan):
    classes_df = JaccardJoin(tile_nodes=12).classes(corpus(spark, ROWS))
    assert Counter(collect_rows(classes_df)) == Counter(cluster_by_brute_force(ROWS))


def test_keeps_one_unmodified_row_per_class(spark, either_plan):
    docs = corpus(spark, ROWS)
    deduped_rows = collect_rows(JaccardJoin().keep_one(docs))
    class_ids = {class_id for _, class_id, *_ in cluster_by_brute_force(ROWS)}
    assert Counter(row[0] for row in deduped_rows) == Counter([*class_ids, 9005])
    assert set(deduped_rows) <= set(collect_rows(docs))


@pytest.mark.parametrize(
    ("own_words", "class_size"),
    [(1, 300), (30, 1)],
    ids=["close copies", "boilerplate"],
)
def test_skewed_bucket_avoids_all_pairs_comparison(
    spark, monkeypatch, own_words, class_size
):
    pair_count = spark.sparkContext.accumulator(0)
    compare = jaccard_join._comparison(0.8)

    def count_and_compare(group):
        pair_count.add(len(group) ** 2)
        return compare(group)

    monkeypatch.setattr(
        jaccard_join, "_comparison", lambda threshold: count_and_compare
    )
    rows = [
        (doc_id, f"{make_text(1, 150)} {make_text(doc_id + 2, own_words)}{doc_id}")
        for doc_id in range(300)
    ]
    result = JaccardJoin(tile_nodes=30).classes(corpus(spark, rows)).collect()
    assert {(row.class_size, row.n_links) for row in result} == {
        (class_size, class_size - 1)
    }
    assert pair_count.value < 300**2 / 20


def test_empty_input_produces_no_classes(spark):
    assert JaccardJoin().classes(corpus(spark, [])).collect() == []


def test_banding_uses_fewest_bands_for_target_recall():
    banding = Banding.for_recall(0.8, 0.9999, 192)
    assert banding.bands * banding.rows <= 192
    assert (
        Banding(banding.bands - 1, banding.rows).recall_at(0.8)
        < 0.9999
        <= banding.recall_at(0.8)
    )


def test_band_collision_rate_matches_theory():
    texts = [make_text(seed, count) for seed in range(400) for count in (84, 104)]
    hashes = Banding(30, 6).hashes(GramSets.of(pa.array(texts), 5))
    assert (hashes[::2] == hashes[1::2]).mean() == pytest.approx(0.8**6, abs=0.02)


def test_connected_components_of_shuffled_path_and_isolated_pair(spark):
    path = random.Random(3).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [(51, 50)]
    components_df = connected_components(
        table(spark, edges, "node bigint, root bigint")
    )
    assert sorted(collect_rows(components_df)) == [
        (node, 0) for node in range(1, 40)
    ] + [(51, 50)]
