"""Per-partition and per-tree routines for distributed random forest training and prediction.

This code runs in Python workers and is serialized with the task, so executors do not need the package installed.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The split feature and highest left-child bin of each node at one depth. Node k routes rows to node 2k of the next
# level, or to 2k + 1 if their bin is higher. No bin exceeds UNSPLIT.
Level = tuple[np.ndarray, np.ndarray]
UNSPLIT = 255

# Bin indices by row and feature, and each row's label and random number, serialized as bytes.
Block = tuple[bytes, bytes, bytes]
PACKED_SCHEMA = "bins binary, labels binary, draws binary"

_DRAW_BITS = 16
_POISSON_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)]) * 2**_DRAW_BITS
)


class Growth(NamedTuple):
    """Parameters shared by all trees. ``widths`` holds the number of bins per feature."""

    widths: np.ndarray
    class_weights: np.ndarray
    min_leaf_rows: int
    seed: int


def pack(
    thresholds: Sequence[Sequence[float]], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each batch of feature arrays, labels and random numbers into one block."""
    for batch in filter(len, batches):
        arrays = (
            _bin_features(thresholds, batch[0]),
            batch[1].to_numpy().astype(np.uint8),
            batch[2].to_numpy(),
        )
        yield pa.record_batch(
            [[array.tobytes()] for array in arrays], ["bins", "labels", "draws"]
        )


def times_drawn(
    draws: Iterable[np.ndarray], seed: int, tree: int
) -> Iterator[np.ndarray]:
    """Return each row's count in a tree's bootstrap sample: a Poisson value derived from the row's random number."""
    lookup = np.searchsorted(
        _POISSON_THRESHOLDS, np.arange(2**_DRAW_BITS) + 0.5
    ).astype(np.uint8)
    factor = _make_rng(seed, tree, 0).integers(2**64, dtype=np.uint64) | np.uint64(1)
    return (
        _take_unchecked(
            lookup, (block * factor >> np.uint64(64 - _DRAW_BITS)).view(np.int64)
        )
        for block in draws
    )


def candidates(growth: Growth, tree: int, depth: int) -> np.ndarray:
    """Sample ceil(sqrt(num_features)) candidate split features for each node at ``depth``."""
    num_features = len(growth.widths)
    shuffled = (
        _make_rng(growth.seed, tree, depth + 1)
        .random((2**depth, num_features))
        .argsort(axis=1)
    )
    return np.sort(shuffled[:, : math.ceil(math.sqrt(num_features))], axis=1)


def histograms(
    growth: Growth, trees: Sequence[Sequence[Level]], packed: Iterable[Block]
) -> Iterator[tuple[int, np.ndarray]]:
    """For each tree, count its sampled rows by label, node of the next level, candidate feature and bin."""
    blocks = [
        tuple(map(np.frombuffer, block, (np.uint8, np.uint8, np.uint64)))
        for block in packed
    ]
    for tree, levels in enumerate(trees if blocks else ()):
        features = candidates(growth, tree, len(levels))
        widths = growth.widths[features]
        offsets = widths.cumsum().reshape(widths.shape) - widths
        total_bins = widths.sum()
        # Both lookup tables are indexed by candidate, then by a combined (label, node) index.
        lookups = (
            np.vstack([features, features]).T.copy(),
            np.vstack([offsets, offsets + total_bins]).T.copy(),
        )
        counts = np.zeros(2 * total_bins, np.int64)
        for (bins, labels, _), bootstrap_counts in zip(
            blocks, times_drawn((block[2] for block in blocks), growth.seed, tree)
        ):
            sampled = np.flatnonzero(bootstrap_counts > 0)
            rows = sampled * len(growth.widths)
            weights = _take_unchecked(bootstrap_counts, sampled).astype(np.int64)
            indices = _route_to_nodes(levels, bins, rows) + _take_unchecked(
                labels, sampled
            ).astype(np.intp) * len(features)
            for feature, offset in zip(*lookups):
                np.add.at(
                    counts,
                    _take_unchecked(offset, indices)
                    + _take_unchecked(bins, rows + _take_unchecked(feature, indices)),
                    weights,
                )
        yield tree, counts.astype(np.min_scalar_type(counts.max())).reshape(
            2, total_bins
        )


def add_counts(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Add two histograms as int64, since either may have been downcast to the smallest dtype that fits."""
    return np.add(one, other, dtype=np.int64)


def next_level(
    growth: Growth, tree: int, levels: Sequence[Level], counts: np.ndarray
) -> tuple[Level, np.ndarray]:
    """Return each node's best split by Gini impurity reduction, and the weighted class counts of its children."""
    features = candidates(growth, tree, len(levels))
    nodes = np.arange(len(features))
    width = growth.widths.max()
    histogram = np.zeros((2, *features.shape, width), np.int64)
    histogram[:, np.arange(width) < growth.widths[features][..., None]] = counts
    left = histogram.cumsum(axis=-1).reshape(2, len(nodes), -1)
    children = np.stack([left, left[..., -1:] - left])
    weighted = children * growth.class_weights[:, None, None]
    sizes = weighted.sum(axis=1)
    # For binary labels, gain depends on the difference in the children's class ratios and is exactly 0 when they match.
    diffs = (
        children[0, 1].astype(float) * children[1, 0]
        - children[1, 1].astype(float) * children[0, 0]
    )
    is_valid = children.sum(axis=1).min(axis=0) >= growth.min_leaf_rows
    if levels:
        is_valid &= np.repeat(levels[-1][1] != UNSPLIT, 2)[:, None]
    gains = np.divide(
        diffs**2, sizes[0] * sizes[1], out=np.zeros(diffs.shape), where=is_valid
    )
    is_split = gains.max(axis=1) > 0
    best = np.where(is_split, gains.argmax(axis=1), width - 1)
    level = features[nodes, best // width].astype(np.uint8), np.where(
        is_split, best % width, UNSPLIT
    ).astype(np.uint8)
    return level, weighted[:, :, nodes, best].transpose(2, 0, 1).reshape(-1, 2)


def leaf_probabilities(weights: np.ndarray) -> np.ndarray:
    """Return each leaf's probability of label 1. As in MLlib, a subtree predicting one label is merged into a leaf."""
    probs = np.zeros(len(weights))
    votes = (weights.argmax(axis=1)[:, None] == [0, 1]) & weights.any(
        axis=1, keepdims=True
    )
    for height in range(len(weights).bit_length()):
        totals, vote_counts = (
            array.reshape(-1, 2**height, 2).sum(axis=1) for array in (weights, votes)
        )
        can_merge = np.count_nonzero(vote_counts, axis=1) == 1
        probs.reshape(-1, 2**height)[can_merge] = totals[can_merge, 1:] / totals[
            can_merge
        ].sum(axis=1, keepdims=True)
    return probs


def predict(
    figures: pa.ListArray,
    thresholds: np.ndarray,
    features: np.ndarray,
    cuts: np.ndarray,
    shares: np.ndarray,
) -> pa.Array:
    """Return each feature array's mean leaf probability across trees. Each tree is stored as a row in level order."""
    bins = _bin_features(thresholds, figures).ravel()
    total = np.zeros(len(figures))
    rows = np.arange(len(figures)) * len(thresholds)
    spans = [
        slice(2**depth - 1, 2 ** (depth + 1) - 1)
        for depth in range(features.shape[1].bit_length())
    ]
    for tree_features, tree_splits, leaf_probs in zip(features, cuts, shares):
        total += _take_unchecked(
            leaf_probs,
            _route_to_nodes(
                [(tree_features[span], tree_splits[span]) for span in spans], bins, rows
            ),
        )
    return pa.array(total / len(shares))


def _route_to_nodes(
    levels: Sequence[Level], bins: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return the node each row reaches below the last level. ``rows`` holds each row's start offset in ``bins``."""
    nodes = np.zeros(len(rows), np.intp)
    for features, splits in levels:
        goes_right = _take_unchecked(
            bins, rows + _take_unchecked(features.astype(np.intp), nodes)
        ) > _take_unchecked(splits, nodes)
        nodes += nodes
        nodes += goes_right
    return nodes


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at indices known to be in range. Clipping is cheaper than bounds checking."""
    return values.take(indices, mode="clip")


def _bin_features(
    thresholds: Sequence[Sequence[float]], figures: pa.ListArray
) -> np.ndarray:
    by_feature = figures.flatten().to_numpy().reshape(len(figures), len(thresholds)).T
    return np.column_stack(
        [
            np.searchsorted(*pair).astype(np.uint8)
            for pair in zip(thresholds, by_feature)
        ]
    )


def _make_rng(seed: int, tree: int, stream_id: int) -> np.random.Generator:
    return np.random.default_rng([tree, stream_id, seed % 2**64])
