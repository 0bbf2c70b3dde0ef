"""Per-document word, symbol and repetition counts used by the quality rules."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm.arrays import (
    span_coverage_mask,
    is_run_start,
    is_duplicated,
    mix,
    row_sums,
)
from millrace.llm.blocks import CAPITAL, LETTER, MARK, TextBlock, Words
from millrace.llm.frames import Columns, annotate
from millrace.operators.table_rules import require_columns

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_nonletters",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
)

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 5


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the following count columns. Words are split on ASCII whitespace; null or empty text has no words.

    * ``n_words`` and ``word_chars``: the number of words and the number of code points in them.
    * ``n_symbols``, ``n_capitals`` and ``n_nonletters``: how many of those code points are in ``#*$%&|<>``, are
      uppercase letters, and are neither letters nor combining marks, respectively.
    * ``n_lines`` and ``n_dup_lines``: non-blank lines, and how many of them duplicate an earlier line.
    * ``n_repeat_words``: words covered by a word 5-gram that repeats within the text, including its first occurrence.
    * ``n_stutters``: words identical to the preceding word.
    """
    return annotate(
        require_columns(docs, ["text"]),
        _compute_statistics,
        ", ".join(f"{name} bigint" for name in STATISTICS),
    )


def _compute_statistics(texts: pa.Array) -> Columns:
    block = TextBlock.of(texts)
    is_space = block.is_space()
    char_classes = block.kinds()
    is_excluded = is_space | block.is_continuation()
    words = block.words(~is_space)
    n_lines, n_distinct_lines = _count_lines(texts)
    return {
        "n_words": words.counts,
        "word_chars": block.lengths - block.count(is_excluded),
        "n_symbols": block.count(block.is_any_of(_SYMBOLS)),
        "n_capitals": block.count((char_classes & CAPITAL != 0) & ~is_excluded),
        "n_nonletters": block.count(
            (char_classes & (LETTER | MARK) == 0) & ~is_excluded
        ),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_stutters": row_sums(~is_run_start(words.codes, words.owners), words.offsets),
    }


def _count_lines(texts: pa.Array) -> np.ndarray:
    """Return the total and distinct counts of non-blank lines in each text."""
    nonblank = (
        list(filter(bytes.strip, (text or b"").split(b"\n")))
        for text in texts.cast(pa.binary()).to_pylist()
    )
    return np.array([(len(lines), len(set(lines))) for lines in nonblank], np.int64).T


def _count_repeated_words(words: Words) -> np.ndarray:
    # Hash each word with its row index so that n-grams from different texts never match.
    starts, ngram_hashes = words.ngrams(
        mix(words.owners << 32 | words.codes), _REPEAT_WINDOW
    )
    repeat_starts = starts[is_duplicated(ngram_hashes)]
    return row_sums(
        span_coverage_mask(
            repeat_starts, repeat_starts + _REPEAT_WINDOW, len(words.codes)
        ),
        words.offsets,
    )
