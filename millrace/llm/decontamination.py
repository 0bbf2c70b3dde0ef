"""Benchmark decontamination: detect exact and near-exact copies of benchmark items in a corpus.

Each item is embedded with repeated CGK random walks and indexed by sampled LSH keys. Each text window of the same
length as an item is embedded the same way, and windows that share a key with an item are verified by exact edit
distance. A lossless prefilter skips windows that share too few word bigrams with the items of their length to match.

The index is shipped to the executors, so the corpus is scanned once without a shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import unique_column_name
from millrace.llm.arrays import (
    is_run_start,
    concat_ranges,
    group_records_by_row,
    slices_by_weight,
    window_hashes,
)
from millrace.llm.blocks import TextBlock, Words
from millrace.llm.edit_sketch import PAD, EditSketch, substring_edit_distances
from millrace.llm.frames import (
    Columns,
    annotate,
    row_key,
    valid_utf8_text,
    apply_preserving_columns,
)
from millrace.operators.joins import join_lookup
from millrace.operators.table_rules import require_columns
from millrace.workspace import checkpoint, measure

# Maximum window length in words. The bigram table uses one bit per length.
MAX_WINDOW = 64

_LEAKS_SCHEMA = (
    "leaks array<struct<item_id: bigint, edit_distance: bigint, last_word: bigint>>"
)
_KEY_BATCH_SIZE = 1 << 15
_COLLISION_BATCH_SIZE = 1 << 19
_BLOCK_BYTES = 4 << 20
# Approximate index overhead of an item's keys, expressed in equivalent bytes of text.
_ITEM_OVERHEAD_BYTES = 200


@dataclass(frozen=True)
class LeakSearch:
    """Finds benchmark items that match a span of text with at most ``edit_rate`` word edits per item word.

    Words are case-insensitive runs of letters and digits. Exact copies are always found, and copies with the maximum
    allowed edits are found at a rate of at least ``recall``. Items longer than 64 words are split into equal chunks,
    and a match on any chunk counts. Null or empty texts and items never match, and items are deduplicated.
    A benchmark larger than ``index_bytes`` is searched in multiple passes to bound the index size.
    """

    edit_rate: float = 0.15
    recall: float = 0.95
    index_bytes: int = 8 << 20

    def mark(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Add ``leaks``, listing each matched ``item_id`` with its best match's ``edit_distance`` and ``last_word``.

        Word positions are zero-based, and ties go to the earliest match. ``benchmark`` needs ``item_id`` and ``text``.
        Every row is searched in full and returned, including duplicates and rows with a null ID. Empty input produces
        an empty result. Extra columns pass through, but an existing ``leaks`` column is overwritten.
        """
        if not 0 <= self.edit_rate < 0.5:
            raise ValueError("the edit rate must lie in [0, 0.5)")
        require_columns(docs, ["doc_id", "text"])
        require_columns(benchmark, ["item_id", "text"])
        items = measure(
            benchmark.select(
                F.col("item_id").cast("bigint"), valid_utf8_text().alias("text")
            ).distinct()
        )
        num_shards = max(
            1,
            math.ceil(
                (items.size_bytes + items.rows * _ITEM_OVERHEAD_BYTES)
                / self.index_bytes
            ),
        )
        sketch = self._sketch()

        def search_shard(shard_id: int) -> DataFrame:
            shard = items.frame.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard_id
            ).toArrow()
            index = _ItemIndex.build(shard, sketch, self.edit_rate)
            return annotate(
                docs,
                partial(_ItemIndex.search, index),
                _LEAKS_SCHEMA,
                block_bytes=_BLOCK_BYTES,
            )

        if num_shards == 1:
            return search_shard(0)
        key_col = unique_column_name(docs, "key")
        other_leaks_col = unique_column_name(docs, "earlier")
        shard_dfs = (
            checkpoint(
                search_shard(n).select(row_key().alias(key_col), F.explode("leaks"))
            )
            for n in range(1, num_shards)
        )
        other_leaks = (
            reduce(DataFrame.union, shard_dfs)
            .groupBy(key_col)
            .agg(F.collect_set("col").alias(other_leaks_col))
        )
        leaks = F.sort_array(F.concat("leaks", F.coalesce(other_leaks_col, F.array())))
        best_matches = F.filter(
            leaks,
            lambda leak, i: (i == 0)
            | ~leak.item_id.eqNullSafe(F.get(leaks, i - 1).item_id),
        )
        joined = join_lookup(
            search_shard(0).withColumn(key_col, row_key()), other_leaks, [key_col]
        )
        return joined.withColumn("leaks", best_matches).drop(key_col, other_leaks_col)

    def drop_leaks(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop documents that contain a benchmark item, leaving the remaining rows unchanged."""
        is_clean = F.size("leaks") == 0
        return apply_preserving_columns(
            docs,
            ["doc_id", "text"],
            lambda df: self.mark(df, benchmark).filter(is_clean),
        )

    def _sketch(self) -> EditSketch:
        """Build a sketch tuned for the worst case: the shortest window that allows the maximum number of edits."""
        max_edits = int(self.edit_rate * MAX_WINDOW)
        length = next(
            length
            for length in range(1, MAX_WINDOW + 1)
            if int(self.edit_rate * length) == max_edits
        )
        return EditSketch.for_recall(length, max_edits, self.recall)


@dataclass(frozen=True)
class _PatternIndex:
    """LSH index of equal-length patterns (items or item chunks). ``owners`` maps the sorted ``keys`` to patterns."""

    items: np.ndarray
    words: np.ndarray
    keys: np.ndarray
    owners: np.ndarray
    edits: int

    @property
    def length(self) -> int:
        return self.words.shape[1]


@dataclass(frozen=True)
class _ItemIndex:
    """Benchmark item index. ``pair_lengths`` maps hashed bigrams to a bitmask of the pattern lengths they occur in."""

    item_ids: pa.Array
    sketch: EditSketch
    by_length: Sequence[_PatternIndex]
    pair_lengths: np.ndarray

    @classmethod
    def build(
        cls, items: pa.Table, sketch: EditSketch, edit_rate: float
    ) -> "_ItemIndex":
        items = items.sort_by("item_id", null_placement="at_start")
        ids = (
            items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        words = TextBlock.of(items["text"].combine_chunks()).alphanumeric_words()
        hashes = words.caseless_hashes()

        num_chunks = -(-words.counts // MAX_WINDOW)
        rows = np.repeat(np.arange(len(num_chunks)), num_chunks)
        chunk_idx = concat_ranges(0, num_chunks)
        starts, ends = (
            words.offsets[rows] + words.counts[rows] * i // num_chunks[rows]
            for i in (chunk_idx, chunk_idx + 1)
        )

        bigram_table = np.zeros(2 << len(hashes).bit_length(), np.uint64)
        slots = _bigram_slots(hashes, bigram_table)
        by_length = []
        for length in np.unique(ends - starts).tolist():
            has_length = ends - starts == length
            positions = starts[has_length, None] + np.arange(length)
            bigram_table[slots[positions[:, :-1]]] |= np.uint64(1 << length - 1)
            keys = sketch.keys(hashes[positions]).ravel()
            order = np.argsort(keys)
            pattern_idx = (order // sketch.repetitions).astype(np.int32)
            max_edits = int(edit_rate * length)
            item_idx = ids.indices.to_numpy()[rows[has_length]]
            by_length.append(
                _PatternIndex(
                    item_idx, hashes[positions], keys[order], pattern_idx, max_edits
                )
            )
        return cls(ids.dictionary, sketch, by_length, bigram_table)

    def search(self, texts: pa.Array) -> Columns:
        words = TextBlock.of(texts).alphanumeric_words()
        matches = np.concatenate(
            [np.zeros((4, 0), np.int64), *self._matches(words)], axis=1
        )
        matches = matches[:, np.lexsort(matches[::-1])]
        rows, item_idx, distances, last_word_idx = matches[
            :, is_run_start(matches[0], matches[1])
        ]
        ids = self.item_ids.take(item_idx)
        return {
            "leaks": group_records_by_row(
                rows,
                len(texts),
                item_id=ids,
                edit_distance=distances,
                last_word=last_word_idx,
            )
        }

    def _matches(self, words: Words) -> Iterator[np.ndarray]:
        hashes = words.caseless_hashes()
        length_masks = self.pair_lengths[_bigram_slots(hashes, self.pair_lengths)]
        hit_positions = np.flatnonzero(length_masks)
        length_masks = length_masks[hit_positions]
        for patterns in self.by_length:
            bigram_positions = hit_positions[
                length_masks & np.uint64(1 << patterns.length - 1) != 0
            ]
            starts = _find_candidate_starts(bigram_positions, patterns, len(hashes))
            for batch in slices_by_weight(
                np.full(len(starts), self.sketch.repetitions), _KEY_BATCH_SIZE
            ):
                yield from self._probe(words, hashes, starts[batch], patterns)

    def _probe(
        self,
        words: Words,
        hashes: np.ndarray,
        starts: np.ndarray,
        patterns: _PatternIndex,
    ) -> Iterator[np.ndarray]:
        """Yield verified matches for the candidate windows, as columns of (row, item, edit distance, last word)."""
        rows = words.owner_at(starts)
        windows = _extract_padded_windows(words, hashes, rows, starts, patterns.length)
        for window_idx, pattern_idx in _iter_collisions(
            self.sketch.keys(windows), patterns
        ):
            row = rows[window_idx]
            context_start = starts[window_idx] - 2 * patterns.edits
            context = _extract_padded_windows(
                words, hashes, row, context_start, patterns.length + 4 * patterns.edits
            )
            distances, ends = substring_edit_distances(
                patterns.words[pattern_idx], context
            )
            matches = np.stack(
                [
                    row,
                    patterns.items[pattern_idx],
                    distances,
                    context_start + ends - 1 - words.offsets[row],
                ]
            )
            yield matches[:, distances <= patterns.edits]


def _iter_collisions(
    keys: np.ndarray, patterns: _PatternIndex
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (window, pattern) index pairs that share a key, batched to limit memory when many items are similar."""
    starts = np.searchsorted(patterns.keys, keys)
    counts = np.searchsorted(patterns.keys, keys, "right") - starts
    totals = counts.sum(axis=1)
    for window_batch in slices_by_weight(totals, _COLLISION_BATCH_SIZE):
        window_idx = np.repeat(
            np.arange(window_batch.start, window_batch.stop), totals[window_batch]
        )
        pattern_idx = patterns.owners[
            concat_ranges(starts[window_batch].ravel(), counts[window_batch].ravel())
        ]
        pairs = np.unique(window_idx * len(patterns.items) + pattern_idx)
        for pair_batch in slices_by_weight(
            np.full(len(pairs), patterns.length), _KEY_BATCH_SIZE
        ):
            yield np.divmod(pairs[pair_batch], len(patterns.items))


def _bigram_slots(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return window_hashes(hashes, 2).view(np.int64) & len(table) - 1


def _find_candidate_starts(
    bigram_positions: np.ndarray, patterns: _PatternIndex, word_count: int
) -> np.ndarray:
    """Return candidate match start positions, given the positions of bigrams that occur in the patterns.

    Each edit breaks at most two bigrams, so a match must retain a minimum number of them, the first near its start.
    """
    max_broken = 2 * patterns.edits
    min_shared = patterns.length - 1 - max_broken
    if min_shared <= 0:
        return np.arange(word_count)
    last_pos = bigram_positions[min_shared - 1 :]
    first_pos = bigram_positions[: len(last_pos)]
    starts = np.unique(
        first_pos[last_pos - first_pos < patterns.length + patterns.edits, None]
        - np.arange(max_broken + 1)
    )
    return starts[starts >= 0]


def _extract_padded_windows(
    words: Words, hashes: np.ndarray, rows: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Extract ``length`` word hashes from each start position, padding positions outside the row's text."""
    positions = starts[:, None] + np.arange(length)
    in_bounds = (positions >= words.offsets[rows, None]) & (
        positions < words.offsets[rows + 1, None]
    )
    return np.where(in_bounds, hashes.take(positions, mode="clip"), PAD)
