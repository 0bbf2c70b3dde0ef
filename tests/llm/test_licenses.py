"""Test license name matching against a brute-force scan, and notices with and without their required phrases."""

import re
from collections import Counter

import pytest

from millrace.llm.license_templates import NOTICES, TEMPLATES
from millrace.llm.licenses import scan_licenses
from tests.llm.corpora import make_edge_case_rows, corpus, make_text

MIT = next(notice.text for notice in NOTICES if notice.label == "mit")
TEXTS = [
    "# "
    + MIT.replace("any person", "every single person")
    .replace(" merge,", "")
    .replace(", ", ",\n# "),
    MIT.replace("without restriction", "with restrictions"),
    " ".join(reversed(MIT.split()))
    + f" {make_text(1, 99)} free of charge {make_text(2, 99)} without restriction",
    "cc by CC-BY cc_by; cc cc by, ccby, écc by. MIT\nLICENSE, mit licensed, mit der License, apache",
    "license. GNU General Public",
    f"{make_text(3, 170_000)} GNU  general public License, version 3",
    *(
        f"{make_text(4, 30)}\n{template.text}\n{make_text(5, 3)}"
        for template in TEMPLATES
    ),
]
ROWS = [*enumerate(TEXTS), *make_edge_case_rows()]


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


@pytest.fixture(scope="module")
def scanned(spark):
    return scan_licenses(corpus(spark, ROWS)).collect()


def test_detected_license_names_match_brute_force(scanned):
    names = {
        template_id: tokenize(template.text)
        for template_id, template in enumerate(TEMPLATES)
        if not template.key_phrases
    }
    assert Counter((row.doc_id, row.text) for row in scanned) == Counter(
        row[:2] for row in ROWS
    )
    for row in scanned:
        tokens = tokenize(row.text)
        candidates = (
            (pos, template_id, name)
            for pos in range(len(tokens))
            for template_id, name in names.items()
        )
        expected = [
            (pos, template_id)
            for pos, template_id, name in candidates
            if tokens[pos : pos + len(name)] == name
        ]
        assert [
            (match.first_word, match.template)
            for match in row.licenses
            if match.template in names
        ] == expected
        assert row.n_words == len(tokens)


def test_every_template_fully_matches_its_own_text(scanned):
    licenses_by_id = {row.doc_id: row.licenses for row in scanned}
    for template_id, template in enumerate(TEMPLATES):
        assert (
            template.label,
            template_id,
            30,
            29 + len(tokenize(template.text)),
            1.0,
        ) in licenses_by_id[6 + template_id]


def test_fuzzy_notice_match_requires_aligned_key_phrases(scanned):
    licenses_by_id = {row.doc_id: row.licenses for row in scanned}
    assert [(match.label, 0.6 < match.score < 1) for match in licenses_by_id[0]] == [
        ("mit", True)
    ]
    assert licenses_by_id[1] == licenses_by_id[2] == []


def test_empty_input_produces_no_matches(spark):
    assert scan_licenses(corpus(spark, [])).collect() == []
