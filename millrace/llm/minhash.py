"""Word n-gram sets, MinHash LSH band hashes and exact Jaccard similarities for a block of texts."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from millrace.llm.arrays import (
    is_run_start,
    mix,
    hash_multipliers,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    slices_by_weight,
)
from millrace.llm.blocks import TextBlock

# Batch sizes, in n-grams, for hashing and for incidence matrix multiplication.
_CACHED_GRAMS = 1 << 15
_MATRIX_COLUMNS = 1 << 13


@dataclass(frozen=True)
class GramSets:
    """The distinct n-gram hashes of each text, stored at ``grams[offsets[i]:offsets[i + 1]]`` for text ``i``."""

    grams: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n: int) -> "GramSets":
        """Build case-insensitive n-grams, split on ASCII whitespace. Text under ``n`` words, even empty, yields one."""
        words = TextBlock.of(texts).spaced_words()
        hashes = words.caseless_hashes()
        _, grams = words.ngrams(hashes, n)
        counts = np.maximum(words.counts - n + 1, 0)

        short_rows = np.flatnonzero(counts == 0)
        lengths = words.counts[short_rows]
        positional_hashes = mix(
            hashes[concat_ranges(words.offsets[short_rows], lengths)]
            + concat_ranges(0, lengths).astype(np.uint64)
        )
        grams = np.insert(
            grams,
            lengths_to_offsets(counts)[short_rows],
            mix(row_sums(positional_hashes, lengths_to_offsets(lengths))),
        )

        offsets = lengths_to_offsets(np.maximum(counts, 1))
        for row_grams in np.split(grams, offsets[1:-1]):
            row_grams.sort()
        distinct = is_run_start(grams, offsets_to_row_indices(offsets))
        return cls(grams[distinct], lengths_to_offsets(row_sums(distinct, offsets)))

    @classmethod
    def from_arrow(cls, list_array: pa.Array) -> "GramSets":
        return cls(
            list_array.flatten().to_numpy().view(np.uint64),
            lengths_to_offsets(list_array.value_lengths().to_numpy()),
        )

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets, self.grams.view(np.int64))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's fingerprint as two 64-bit halves, for detecting identical sets."""
        return tuple(
            row_sums(half, self.offsets).view(np.int64)
            for half in (self.grams, mix(self.grams))
        )

    def similarities(self) -> np.ndarray:
        """Return the exact pairwise Jaccard similarity matrix, with the diagonal set to 0."""
        order = np.argsort(self.grams)
        is_first = is_run_start(self.grams[order])
        is_shared = ~(is_first & np.roll(is_first, -1))
        rows = offsets_to_row_indices(self.offsets)[order[is_shared]]
        columns = np.cumsum(is_first[is_shared]) - 1

        intersections = np.zeros((len(self.sizes), len(self.sizes)))
        split_points = np.flatnonzero(is_run_start(columns // _MATRIX_COLUMNS))[1:]
        for batch_rows, batch_columns in zip(
            np.split(rows, split_points),
            np.split(columns % _MATRIX_COLUMNS, split_points),
        ):
            incidence = np.zeros(
                (len(self.sizes), batch_columns.max(initial=0) + 1), np.float32
            )
            incidence[batch_rows, batch_columns] = 1
            intersections += incidence @ incidence.T
        np.fill_diagonal(intersections, 0)
        return intersections / (self.sizes[:, None] + self.sizes - intersections)


@dataclass(frozen=True)
class Banding:
    """LSH banding: two sets are a candidate pair if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding within ``max_hashes`` that reaches ``recall`` at the given threshold."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_hashes, 0, -1):
            if cls(max_hashes // rows, rows).recall_at(threshold) >= recall:
                bands = (
                    1
                    if threshold == 1
                    else math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))
                )
                return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    def recall_at(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def hashes(self, sets: GramSets) -> np.ndarray:
        """Return one row of band hashes per set. Each band uses different hash functions."""
        multipliers = hash_multipliers(0, self.bands * self.rows)
        grams32 = sets.grams.astype(np.uint32) | 1
        signatures = np.empty((len(multipliers), len(sets.sizes)), np.uint32)
        for batch in slices_by_weight(sets.sizes, _CACHED_GRAMS):
            grams = grams32[sets.offsets[batch.start] : sets.offsets[batch.stop]]
            starts = sets.offsets[batch] - sets.offsets[batch.start]
            for min_hashes, multiplier in zip(
                signatures, multipliers.astype(np.uint32)
            ):
                min_hashes[batch] = np.minimum.reduceat(grams * multiplier, starts)
        return (
            mix(signatures * multipliers[:, None])
            .reshape(self.bands, self.rows, -1)
            .sum(axis=1)
            .T.astype(np.int64)
        )
