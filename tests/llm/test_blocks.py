"""Test the array helpers and block tokenization against pure Python references."""

import unicodedata

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.arrays import span_coverage_mask, is_duplicated, slices_by_weight
from millrace.llm.blocks import TextBlock, Words

quick_settings = settings(max_examples=60, deadline=None, database=None)
TEXTS = st.lists(st.none() | st.text() | st.text("ab é\n\t日𝒳,"), max_size=6)


def unpack_words(words: Words) -> list[list[bytes]]:
    flat_words = words.vocabulary.to_arrow().take(words.codes).to_pylist()
    return [
        flat_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]


@quick_settings
@given(TEXTS)
def test_block_tokenization_matches_per_text_split(texts):
    block = TextBlock.of(pa.array(["ignored", *texts], pa.string())[1:])
    texts = [text or "" for text in texts]
    assert unpack_words(block.spaced_words()) == [
        text.encode().split() for text in texts
    ]
    cleaned = [
        "".join(
            char if unicodedata.category(char)[0] in "LMN" else " " for char in text
        )
        for text in texts
    ]
    assert unpack_words(block.alphanumeric_words()) == [
        text.encode().split() for text in cleaned
    ]


def test_word_hashes_are_case_insensitive_and_stable_across_blocks():
    first, second = (
        TextBlock.of(pa.array([text])).spaced_words().caseless_hashes()
        for text in ("Été ab", "ba éTÉ")
    )
    assert first[0] == second[1] and first[1] != second[0]


@quick_settings
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(1, 9))))
def test_span_coverage_and_duplicate_masks_match_reference(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    expected = {pos for start, length in spans for pos in range(start, start + length)}
    assert (
        set(np.flatnonzero(span_coverage_mask(starts, starts + lengths, 30)))
        == expected
    )
    assert is_duplicated(starts).tolist() == [
        starts.tolist().count(start) > 1 for start in starts
    ]


def test_slices_by_weight_isolates_oversized_element():
    weights = np.array([2, 2, 9, 0, 4, 1])
    assert list(slices_by_weight(weights, 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]
