"""Test text statistics against pure Python, robust covariance against known parameters, and quality verdicts."""

import re
from collections import Counter

import numpy as np
import pytest

from millrace.llm.quality import assess_quality
from millrace.llm.robust_covariance import chi_square_quantile, fit_mcd
from tests.llm.corpora import make_edge_case_rows, corpus, make_text, table, words

# Deliberately corrupted synthetic texts.
LOW_QUALITY_TEXTS = {
    500: " ".join(word + "###" for word in words(1, 80)),
    501: make_text(2, 80).upper(),
    502: " | ".join(words(3, 80)),
    503: " ".join(f"{word} {word}" for word in words(4, 40)),
    504: (make_text(5, 12) + "\n") * 9,
    505: make_text(6, 9),
}
ROWS = [
    *(
        (doc_id, make_text(doc_id, 30 + 7 * doc_id), "en", "web")
        for doc_id in range(60)
    ),
    *(
        (doc_id, make_text(doc_id, 90 + doc_id).upper(), "en", "headlines")
        for doc_id in range(100, 150)
    ),
    *((doc_id, make_text(doc_id, 120), "en", "tiny") for doc_id in range(200, 203)),
    *((doc_id, LOW_QUALITY_TEXTS[500], "en", "web") for doc_id in range(300, 400)),
    *((doc_id, text, "en", "web") for doc_id, text in LOW_QUALITY_TEXTS.items()),
    *make_edge_case_rows(),
]


def compute_reference_counts(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def verdicts(spark):
    return assess_quality(corpus(spark, ROWS)).collect()


def test_counts_and_base_rule_match_reference(verdicts):
    actual = [
        (
            r.doc_id,
            r.n_words,
            r.word_chars,
            r.n_symbols,
            r.n_dup_lines,
            r.n_repeat_words,
        )
        for r in verdicts
    ]
    assert Counter(actual) == Counter(
        (row[0], *compute_reference_counts(row[1])) for row in ROWS
    )
    assert all(
        r.base_failed == (r.n_words < 10 or 5 * r.n_repeat_words > r.n_words)
        for r in verdicts
    )
    assert not any(row.kept and row.base_failed for row in verdicts)


def test_rejects_low_quality_texts_even_when_duplicates_dominate_source(verdicts):
    assert not [
        row.doc_id
        for row in verdicts
        if row.kept and row.doc_id in {*LOW_QUALITY_TEXTS, *range(300, 400)}
    ]


def test_assesses_quality_per_source_regardless_of_text_length(verdicts):
    kept_ids = Counter(row.doc_id for row in verdicts if row.kept)
    assert kept_ids == Counter(
        [
            *range(60),
            *range(100, 150),
            200,
            201,
            202,
            None,
            9003,
            9004,
            9004,
            9005,
            9005,
            9006,
        ]
    )


def test_mcd_estimate_is_robust_to_25_percent_outliers(spark):
    rng = np.random.default_rng(1)
    true_cov = np.array([[900.0, 540.0], [540.0, 900.0]])
    points = np.vstack(
        [
            rng.multivariate_normal([50, -20], true_cov, 6000),
            rng.normal(400, 5, (2000, 2)),
        ]
    )
    rows = [("a", point) for point in points.tolist()] + [(None, [1.0, 2.0])]
    df = table(spark, rows, "g string, vector array<double>")
    estimates = {row.g: row for row in fit_mcd(df, ["g"], 2).frame.collect()}

    whitening = np.zeros((2, 2))
    whitening[np.tril_indices(2)] = estimates["a"].whitening
    estimated_cov = np.linalg.inv(whitening.T @ whitening)
    assert estimates["a"].center == pytest.approx([50, -20], abs=3)
    assert estimated_cov / estimated_cov[0, 0] == pytest.approx(
        true_cov / true_cov[0, 0], abs=0.1
    )
    assert (estimates[None].center, estimates[None].whitening) == ([1, 2], [1, 0, 1])


@pytest.mark.parametrize(
    ("degrees", "quantile"), [(1, 3.8415), (2, 5.9915), (7, 14.0671)]
)
def test_chi_square_quantiles_match_published_values(degrees, quantile):
    assert chi_square_quantile(0.05, degrees) == pytest.approx(quantile, abs=1e-4)


def test_empty_input_produces_no_verdicts(spark):
    assert assess_quality(corpus(spark, [])).collect() == []
