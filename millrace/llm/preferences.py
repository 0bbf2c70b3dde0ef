"""Formatting of chosen and rejected conversations as preference training examples.

The leading turns shared by both conversations form the prompt, which is rendered and tokenized once and excluded from
the loss. The remaining turns on each side form its completion, with a loss mask that marks the assistant's tokens.
"""

import base64
import os
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.errors import InputError
from millrace.llm.frames import Columns, annotate, valid_utf8_text
from millrace.operators.joins import join_lookup
from millrace.operators.ranking import with_row_number
from millrace.operators.table_rules import require_columns
from millrace.workspace import measure

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern applied before byte-level BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Tokenization is quadratic in the length of a whitespace or non-whitespace run, so longer runs are encoded in chunks.
_MAX_RUN_LENGTH = 4096
_LONG_RUN_PATTERN = re.compile(
    rf"((?<!\S)\S{{{_MAX_RUN_LENGTH},}}|(?<!\s)\s{{{_MAX_RUN_LENGTH},}})"
)

_SIDES = ("chosen", "rejected")
_TURN_COLUMNS = ("conv_id", "turn", "role", "text")
_TOKENS_SCHEMA = (
    "prompt_ids array<int>, chosen_ids array<int>, chosen_mask array<tinyint>,"
    " rejected_ids array<int>, rejected_mask array<tinyint>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering a turn as ``start``, role, line feed, text, ``end``, line feed.

    The two special tokens get the first two ids after the vocabulary. Inside a turn's text they are encoded as plain text.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)


def load_encoding(path: str | None = None) -> tiktoken.Encoding:
    """Load a byte-level BPE rank file, defaulting to the multilingual vocabulary in ``TOKENIZER_DIR``."""
    file = Path(path or Path(os.environ.get("TOKENIZER_DIR", ""), DEFAULT_VOCABULARY))
    if not file.is_file():
        raise InputError(f"no vocabulary at {file}: pass its path or set TOKENIZER_DIR")
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, file.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        file.stem, pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    encoding: tiktoken.Encoding,
    template: ChatTemplate = ChatTemplate(),
    row_turns: int = 4096,
) -> DataFrame:
    """Build one example per ``conv_id`` from two DataFrames with ``conv_id``, ``turn``, ``role`` and ``text``.

    Each example has the rendered ``prompt``, ``chosen`` and ``rejected``, their turn counts and token ids, and a loss
    mask per completion: 1 for the text and end token of a trained role's turn. ``status`` is ``identical`` if the sides
    match, ``untrainable`` if either completion has no such turn (e.g. a side is missing), and ``ready`` otherwise.

    Turns are sorted by turn number (nulls first), role and text, and are equal if their role and text match. A null
    role or text is treated as empty, duplicate rows and rows with a null ``conv_id`` are dropped, and extra columns are
    ignored. Pairs longer than ``row_turns`` turns are split across rows numbered by ``part``; concatenate their columns
    to restore the pair. Every part carries the status of the whole pair. Text is never truncated, and empty input gives
    no examples.
    """
    sides = (
        require_columns(df, _TURN_COLUMNS).select(
            *_TURN_COLUMNS, F.lit(side).alias("side")
        )
        for side, df in zip(_SIDES, (chosen, rejected))
    )
    return format_paired_turns(DataFrame.union(*sides), encoding, template, row_turns)


def format_paired_turns(
    turns: DataFrame,
    encoding: tiktoken.Encoding,
    template: ChatTemplate = ChatTemplate(),
    row_turns: int = 4096,
) -> DataFrame:
    """Build examples as in ``format_preferences`` from one DataFrame whose ``side`` is ``chosen`` or ``rejected``.

    Rows with a null or any other side are ignored. This variant is cheaper: a pair within one partition is shuffled as
    a single record, so compression nearly eliminates the second copy of the shared turns.
    """
    pairs = _split_at_divergence(_clean_turns(turns), row_turns, template.trained_roles)
    sections = ("prompt", *_SIDES)

    def render_turns(column: str) -> Column:
        start = F.lit(template.start)
        end = F.lit(template.end)
        newline = F.lit("\n")
        rendered = F.transform(
            column,
            lambda turn: F.concat(start, turn.role, newline, turn.text, end, newline),
        )
        return F.array_join(rendered, "")

    n_bytes = F.aggregate(
        F.concat(*sections), F.lit(0), lambda acc, turn: acc + F.octet_length(turn.text)
    )
    tokenized = annotate(
        pairs,
        partial(_tokenize, encoding, template),
        _TOKENS_SCHEMA,
        n_bytes,
        *map(F.col, sections),
    )
    counts = {f"n_{name}_turns": F.size(name) for name in sections}
    return tokenized.withColumns(
        counts | {name: render_turns(name) for name in sections}
    )


def _split_at_divergence(
    turns: DataFrame, row_turns: int, trained_roles: Sequence[str]
) -> DataFrame:
    """Return the ``prompt``, ``chosen`` and ``rejected`` turns and the pair ``status`` per ``conv_id`` and ``part``."""
    turn_counts = turns.groupBy("conv_id", "side").agg(F.count("*").alias("turns"))
    oversized_ids = measure(
        turn_counts.filter(F.col("turns") > row_turns).select("conv_id").distinct()
    )
    if oversized_ids.rows:
        oversized_turns = join_lookup(
            turns, oversized_ids, ["conv_id"], "semi"
        ).distinct()
        ranked = with_row_number(
            oversized_turns, ["turn", "role", "text"], ["conv_id", "side"]
        )
        chunked = ranked.withColumn(
            "part", F.floor((F.col("place") - 1) / row_turns).cast("int")
        ).drop("place")
        turns = join_lookup(turns, oversized_ids, ["conv_id"], "anti").unionByName(
            chunked
        )

    def collect_sorted_turns(side: str) -> Column:
        ordered = F.sort_array(
            F.collect_set(
                F.when(F.col("side") == side, F.struct("turn", "role", "text"))
            )
        )
        return F.transform(ordered, lambda turn: turn.dropFields("turn")).alias(side)

    turn_offset = F.col("part").cast("bigint") * row_turns
    pairs = turns.groupBy("conv_id", "part").agg(*map(collect_sorted_turns, _SIDES))
    pairs = pairs.withColumn("marks", _turn_boundaries(turn_offset, trained_roles))
    if oversized_ids.rows:
        pair_boundaries = F.struct(
            F.min("marks.fork").alias("fork"),
            *(F.max(f"marks.{side}").alias(side) for side in _SIDES),
        )
        oversized_boundaries = (
            join_lookup(pairs, oversized_ids, ["conv_id"], "semi")
            .groupBy("conv_id")
            .agg(pair_boundaries.alias("whole"))
        )
        pairs = join_lookup(pairs, oversized_boundaries, ["conv_id"]).withColumn(
            "marks", F.coalesce("whole", "marks")
        )

    divergence = F.col("marks.fork")
    is_trainable = (F.col("marks.chosen") >= divergence) & (
        F.col("marks.rejected") >= divergence
    )
    status = (
        F.when(divergence.isNull(), "identical")
        .when(is_trainable, "ready")
        .otherwise("untrainable")
        .alias("status")
    )
    prompt_length = F.greatest(
        F.least(divergence - turn_offset, F.size("chosen")), F.lit(0)
    ).cast("int")
    completions = (
        F.slice(side, prompt_length + 1, F.size(side)).alias(side) for side in _SIDES
    )
    return pairs.select(
        "conv_id",
        "part",
        F.slice("chosen", 1, prompt_length).alias("prompt"),
        *completions,
        status,
    )


def _turn_boundaries(turn_offset: Column, trained_roles: Sequence[str]) -> Column:
    """Return pair-level indices of a part's first differing turn (``fork``) and last trained turn per side, or null."""

    def find_last_trained_turn(side: str) -> Column:
        indices = F.transform(
            side, lambda turn, i: F.when(turn.role.isin(*trained_roles), i)
        )
        return (turn_offset + F.array_max(indices)).alias(side)

    matches = F.zip_with(*_SIDES, lambda chosen, rejected: chosen.eqNullSafe(rejected))
    mismatch_indices = F.transform(matches, lambda is_match, i: F.when(~is_match, i))
    return F.struct(
        (turn_offset + F.array_min(mismatch_indices)).alias("fork"),
        *map(find_last_trained_turn, _SIDES),
    )


def _clean_turns(turns: DataFrame) -> DataFrame:
    require_columns(turns, [*_TURN_COLUMNS, "side"])
    return turns.filter(
        F.col("conv_id").isNotNull() & F.col("side").isin(*_SIDES)
    ).select(
        "conv_id",
        "side",
        F.lit(0).alias("part"),
        "turn",
        F.coalesce(F.make_valid_utf8("role"), F.lit("")).alias("role"),
        F.coalesce(valid_utf8_text(), F.lit("")).alias("text"),
    )


def _tokenize(
    encoding: tiktoken.Encoding,
    template: ChatTemplate,
    _: pa.Array,
    prompts: pa.Array,
    *completions: pa.Array,
) -> Columns:
    columns = {
        "prompt_ids": [
            _encode_turns(encoding, template, turns)[0] for turns in prompts.to_pylist()
        ]
    }
    for side, conversations in zip(_SIDES, completions):
        ids, masks = zip(
            *(
                _encode_turns(encoding, template, turns)
                for turns in conversations.to_pylist()
            )
        )
        columns |= {f"{side}_ids": list(ids), f"{side}_mask": list(masks)}
    return columns


def _encode_turns(
    encoding: tiktoken.Encoding,
    template: ChatTemplate,
    turns: Sequence[Mapping[str, str]],
) -> tuple[list[int], list[int]]:
    start_id = encoding.n_vocab
    end_id = encoding.n_vocab + 1
    newline_ids = encoding.encode_ordinary("\n")
    ids, mask = [], []
    for turn in turns:
        header = [start_id, *_encode_text(encoding, turn["role"]), *newline_ids]
        body = [*_encode_text(encoding, turn["text"]), end_id]
        ids += header + body + newline_ids
        mask += (
            [0] * len(header)
            + [int(turn["role"] in template.trained_roles)] * len(body)
            + [0] * len(newline_ids)
        )
    return ids, mask


def _encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    if len(text) <= _MAX_RUN_LENGTH:
        return encoding.encode_ordinary(text)
    ids = []
    for i, segment in enumerate(_LONG_RUN_PATTERN.split(text)):
        chunk_size = _MAX_RUN_LENGTH if i % 2 else len(text)
        for start in range(0, len(segment), chunk_size):
            ids += encoding.encode_ordinary(segment[start : start + chunk_size])
    return ids
