"""Locality-sensitive hashing (LSH) for edit distance, and exact edit distance for verifying candidates.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each step emits the
current symbol, and a hash of the step and symbol decides whether to advance. After an edit, the walks over two
sequences diverge until they resynchronize, so a small edit distance becomes a small Hamming distance. Sampling a
few positions of the embedding then gives a key that similar sequences often share.
"""

from dataclasses import dataclass

import numpy as np

from millrace.llm.arrays import mix, hash_multipliers

PAD = np.uint64(0)

_SAMPLED_POSITIONS = 3
_TRIALS = 500
_MAX_REPETITIONS = 1 << 12


@dataclass(frozen=True)
class EditSketch:
    """LSH sketch of ``repetitions`` independent, sampled CGK walks. Adding repetitions preserves existing keys."""

    repetitions: int

    @classmethod
    def for_recall(cls, length: int, num_edits: int, recall: float) -> "EditSketch":
        """Return the sketch with the fewest repetitions that achieves ``recall`` on randomly edited sequences."""
        rng = np.random.default_rng(0)
        originals = mix(np.arange(_TRIALS * length)).reshape(_TRIALS, length)
        edited = np.array(
            [_apply_random_edits(original, num_edits, rng) for original in originals]
        )
        # Add a margin of two standard errors to account for sampling error.
        min_hits = min(
            _TRIALS,
            int(
                np.ceil(_TRIALS * recall + 2 * np.sqrt(_TRIALS * recall * (1 - recall)))
            ),
        )
        sketch = cls(64)
        while sketch.repetitions <= _MAX_REPETITIONS:
            hits = np.logical_or.accumulate(
                sketch.keys(originals) == sketch.keys(edited), axis=1
            ).sum(axis=0)
            if hits[-1] >= min_hits:
                return cls(int(np.searchsorted(hits, min_hits)) + 1)
            sketch = cls(4 * sketch.repetitions)
        raise ValueError(
            f"a recall of {recall} is out of reach at {num_edits} edits in {length} words"
        )

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Compute one LSH key per repetition for each row of 64-bit symbols."""
        num_windows, length = windows.shape
        # A walk advances every other step on average, so further steps would mostly emit padding.
        num_steps = 2 * length
        seeds = hash_multipliers(1, self.repetitions)
        step_multipliers = (
            mix(seeds + np.arange(num_steps, dtype=np.uint64)[:, None]) | 1
        )
        # A key is a randomly weighted sum of the symbols emitted at the sampled steps; all other steps have weight 0.
        draws = mix(~seeds + np.arange(_SAMPLED_POSITIONS, dtype=np.uint64)[:, None])
        step_weights = np.zeros((num_steps, self.repetitions), np.uint64)
        np.add.at(
            step_weights,
            ((draws >> 32) * np.uint64(num_steps) >> 32, np.arange(self.repetitions)),
            draws | 1,
        )

        # A walk never advances past the padding symbol, so it stops at the end of its window.
        padded = np.pad(windows, ((0, 0), (0, 1)), constant_values=PAD).ravel()
        starts = np.arange(num_windows)[:, None] * (length + 1)
        positions = np.tile(starts, self.repetitions)
        keys = np.tile(seeds, (num_windows, 1))
        for multipliers, weights in zip(step_multipliers, step_weights):
            symbols = padded[positions]
            keys += symbols * weights
            positions += (symbols * multipliers).view(np.int64) < 0
        return keys


def substring_edit_distances(
    patterns: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pattern's minimum edit distance to any substring of its window, and that substring's end offset."""
    positions = np.arange(windows.shape[1] + 1)
    distances = np.zeros((len(patterns), len(positions)), np.int64)
    for symbols in patterns.T:
        costs = distances + 1
        np.minimum(
            costs[:, 1:],
            distances[:, :-1] + (windows != symbols[:, None]),
            out=costs[:, 1:],
        )
        distances = np.minimum.accumulate(costs - positions, axis=1) + positions
    return distances.min(axis=1), distances.argmin(axis=1)


def _apply_random_edits(
    original: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy with random insertions, deletions and substitutions, padded or truncated to the original length."""
    symbols = original.tolist()
    random_symbols = rng.integers(1, 1 << 64, 2 * num_edits, np.uint64).tolist()
    for new_symbol in random_symbols[:num_edits]:
        position = rng.integers(len(symbols))
        symbols[position : position + 1] = (
            [],
            [new_symbol],
            [new_symbol, symbols[position]],
        )[rng.integers(3)]
    return np.array((symbols + random_symbols[num_edits:])[: len(original)], np.uint64)
