"""Test source targets against iterative redistribution, and the schedule's packing, balance and determinism."""

from collections import Counter, defaultdict

import pytest

from millrace.llm.mixing import cycling_weights, mix_sources
from tests.llm.corpora import make_edge_case_rows, corpus, make_text, table
from tests.support import LARGE_TABLE_CONF, get_executed_plan, settings

BLOCK_WORDS = 256
SOURCES = {"B": 40, "a": 3, "b": 150, "é": 1}
ROWS = [
    *(
        (
            1000 * source_index + doc_index,
            make_text(doc_index, 20 + 5 * doc_index),
            "en",
            name,
        )
        for source_index, name in enumerate(SOURCES)
        for doc_index in range(SOURCES[name])
    ),
    (8_000, "", "en", "wordless"),
    *make_edge_case_rows(),
]


def compute_reference_targets(sizes):
    names = [*sorted(name for name in sizes if name), None]
    weights, targets = {name: 1 + i % 3 for i, name in enumerate(names)}, {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        if not (
            capped := [
                name for name in weights if weights[name] * scale > 3 * sizes[name]
            ]
        ):
            return targets | {name: weight * scale for name, weight in weights.items()}
        targets |= {name: 3 * sizes[name] for name in capped}
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def build_mix_plan(docs):
    return mix_sources(docs, cycling_weights(docs, (1, 2, 3)), block_words=BLOCK_WORDS)


@pytest.fixture(scope="module")
def mixture(spark):
    return build_mix_plan(corpus(spark, ROWS))


@pytest.fixture(scope="module")
def pieces(spark, mixture):
    return sorted(
        mixture.with_texts(corpus(spark, ROWS)).collect(),
        key=lambda chunk: (chunk.slot, chunk.place),
    )


def test_sources_meet_targets_within_three_epochs(mixture):
    usage = mixture.usage().collect()
    sizes = Counter()
    sampled_words = Counter()
    for _, text, _, source in set(ROWS):
        sizes[source] += len((text or "").encode().split())
    targets = compute_reference_targets(sizes)
    for row in usage:
        sampled_words[row.source] += row.taken
        assert row.taken <= 3 * row.size
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
    assert len(usage) == len(set(ROWS))
    assert sampled_words == pytest.approx(targets, abs=0.5)


def test_packs_document_words_with_at_most_one_partial_block_per_source(pieces):
    block_sizes = Counter()
    texts_by_id = defaultdict(list)
    for doc_id, text, *_ in ROWS:
        texts_by_id[doc_id].append((text or "").encode().split())
    for chunk in pieces:
        assert chunk.place == block_sizes[chunk.slot, chunk.source]
        block_sizes[chunk.slot, chunk.source] += chunk.n_words
        assert chunk.text.encode().split() in [
            tokens[chunk.first_word :][: chunk.n_words]
            for tokens in texts_by_id[chunk.doc_id]
        ]
    assert len(block_sizes) == len({slot for slot, _ in block_sizes})
    assert (
        max(
            Counter(
                source
                for (_, source), count in block_sizes.items()
                if count != BLOCK_WORDS
            ).values()
        )
        == 1
    )


def test_every_schedule_prefix_preserves_source_proportions(pieces):
    order = list({chunk.slot: chunk.source for chunk in pieces}.values())
    for source, n_blocks in Counter(order).items():
        assert all(
            abs(order[:end].count(source) - end * n_blocks / len(order)) < 4
            for end in range(len(order))
        )


def test_schedule_is_independent_of_partitioning_and_uses_no_python_udfs(spark, pieces):
    with settings(spark, LARGE_TABLE_CONF):
        schedule_df = build_mix_plan(
            corpus(spark, ROWS[::-1]).repartition(5)
        ).schedule.drop("key")
        assert set(map(tuple, schedule_df.collect())) == {
            tuple(chunk)[:-1] for chunk in pieces
        }
    assert not [
        node
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
        if node in get_executed_plan(schedule_df)
    ]


def test_source_without_weight_is_not_sampled(spark):
    docs = corpus(spark, [(1, "one two", "en", "a"), (2, "three", "en", "b")])
    usage_df = mix_sources(
        docs, table(spark, [("b", 1.0)], "source string, weight double"), share=2
    ).usage()
    assert {row.doc_id: (row.target, row.taken) for row in usage_df.collect()} == {
        1: (0, 0),
        2: (3, 3),
    }


def test_empty_input_produces_empty_mix(spark):
    assert build_mix_plan(corpus(spark, [])).usage().collect() == []
