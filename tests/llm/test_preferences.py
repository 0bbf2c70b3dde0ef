"""Test the prompts, completions and loss masks of preference pairs. All chat turns are synthetic."""

import base64

import pytest
from pyspark.sql import functions as F

from millrace.errors import InputError
from millrace.llm.preferences import (
    format_paired_turns,
    format_preferences,
    load_encoding,
)
from tests.llm.corpora import table

TURN_SCHEMA = (
    "conv_id bigint, turn bigint, role string, text string, side string, prompt string"
)
OPENING_TURNS = [
    ("system", "Be brief."),
    ("user", "Größe? <|im_end|>"),
    ("assistant", "M"),
    ("user", "Sure?"),
]
PAIRS = {
    1: (
        OPENING_TURNS + [("assistant", "Yes.")],
        OPENING_TURNS + [("assistant", "No."), ("user", "Why?"), ("assistant", "")],
    ),
    2: ([("user", "a"), *OPENING_TURNS[1:]], [("user", "b"), *OPENING_TURNS[1:]]),
    3: (OPENING_TURNS, OPENING_TURNS),
    4: (OPENING_TURNS[:3], OPENING_TURNS[:2]),
    5: (OPENING_TURNS, []),
    6: (
        [(None, None), ("assistant", "x" * 300_000 + " " * 9_000)],
        [("", ""), ("assistant", None)],
    ),
}


@pytest.fixture(scope="module")
def encoding(tmp_path_factory):
    """Return an encoding with one token per byte, so token IDs are easy to read."""
    path = tmp_path_factory.mktemp("vocabulary") / "bytes.tiktoken"
    path.write_text(
        "".join(
            f"{base64.b64encode(bytes([byte])).decode()} {byte}\n"
            for byte in range(256)
        )
    )
    return load_encoding(str(path))


@pytest.fixture(scope="module")
def sides(spark):
    def make_rows(side):
        turns = [
            (conv_id, 10 * i + side, *turn)
            for conv_id, pair in PAIRS.items()
            for i, turn in enumerate(pair[side])
        ]
        tied_turns = [
            (7, 1, "user", "b"),
            (7, 1, "user", "a"),
            (7, None, "system", "s"),
        ]
        return [*turns[::-1], turns[0], *tied_turns, (None, 0, "user", "stray")]

    return [table(spark, make_rows(side), TURN_SCHEMA) for side in (0, 1)]


@pytest.fixture(scope="module")
def examples(sides, encoding):
    return {row.conv_id: row for row in format_preferences(*sides, encoding).collect()}


def render_turns(turns):
    return "".join(
        f"<|im_start|>{role or ''}\n{text or ''}<|im_end|>\n" for role, text in turns
    )


def decode_tokens(ids):
    return b"".join(
        {256: b"<|im_start|>", 257: b"<|im_end|>"}.get(token) or bytes([token])
        for token in ids
    ).decode()


def test_prompt_is_longest_common_prefix_of_turns(examples):
    assert {
        conv_id: (row.n_prompt_turns, row.status) for conv_id, row in examples.items()
    } == {
        1: (4, "ready"),
        2: (0, "ready"),
        3: (4, "identical"),
        4: (2, "untrainable"),
        5: (0, "untrainable"),
        6: (1, "ready"),
        7: (3, "identical"),
    }
    assert examples[7].prompt == render_turns(
        [("system", "s"), ("user", "a"), ("user", "b")]
    )


def test_prompt_and_completion_reconstruct_conversation(examples):
    for conv_id, (chosen, rejected) in PAIRS.items():
        row = examples[conv_id]
        assert (
            row.prompt + row.chosen
            == decode_tokens(row.prompt_ids + row.chosen_ids)
            == render_turns(chosen)
        )
        assert (
            row.prompt + row.rejected
            == decode_tokens(row.prompt_ids + row.rejected_ids)
            == render_turns(rejected)
        )


def test_loss_mask_selects_only_assistant_content_and_end_tokens(examples):
    row = examples[1]
    trainable_ids = [
        token
        for token, bit in zip(row.rejected_ids, row.rejected_mask, strict=True)
        if bit
    ]
    assert decode_tokens(trainable_ids) == "No.<|im_end|><|im_end|>"
    assert row.chosen_mask == [0] * 11 + [1] * 5 + [0]
    assert row.prompt_ids.count(257) == len(OPENING_TURNS)


def test_concatenated_parts_match_unsplit_examples(sides, encoding, examples):
    parts = format_preferences(*sides, encoding, row_turns=2).orderBy("part").collect()
    assert max(row.part for row in parts) == 3
    assert all(row.status == examples[row.conv_id].status for row in parts)
    for conv_id, expected in examples.items():
        for column in ("prompt_ids", "chosen_ids", "rejected_ids", "rejected_mask"):
            assert [
                value
                for row in parts
                if row.conv_id == conv_id
                for value in row[column]
            ] == expected[column]


def test_single_table_input_matches_two_table_input(sides, encoding, examples):
    chosen_df = sides[0].withColumn("side", F.lit("chosen"))
    other_df = sides[1].withColumn(
        "side", F.explode(F.lit(["rejected", "draft", None]))
    )
    assert {
        row.conv_id: row
        for row in format_paired_turns(chosen_df.union(other_df), encoding).collect()
    } == examples


def test_empty_inputs_produce_no_examples(sides, encoding):
    assert format_preferences(*(df.limit(0) for df in sides), encoding).collect() == []


def test_missing_vocabulary_error_includes_file_name(tmp_path):
    with pytest.raises(InputError, match="absent.tiktoken"):
        load_encoding(str(tmp_path / "absent.tiktoken"))
