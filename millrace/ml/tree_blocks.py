"""Executor-side operations on blocks of rows, for training and applying boosted trees on large tables.

This code runs in Python workers and is serialized with the task, so executors do not need the package installed.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa

# A split is (node, feature, threshold). The root is node 0, and the k-th split routes its node's rows to node 2k + 1,
# or to 2k + 2 if the feature exceeds the threshold. A tree consists of its splits and a value for each node.
Split = tuple[int, int, float]
Tree = tuple[Sequence[Split], Sequence[float]]

# Bin indices with shape (features, rows), and the residual of each row.
Block = tuple[np.ndarray, np.ndarray]

PACKED_SCHEMA = "bins binary, labels binary"

# Enough Arrow batches to amortize NumPy call overhead, but few enough to fit in the CPU cache.
_BATCHES_PER_BLOCK = 6


def pack(
    thresholds: Sequence[Sequence[float]], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize each batch of feature arrays and labels into one row, replacing feature values with bin indices."""
    for batch in filter(len, batches):
        bins = [
            np.searchsorted(edges, values)
            for edges, values in zip(thresholds, _to_feature_major(batch[0]))
        ]
        arrays = np.array(bins, _bin_dtype(thresholds)), batch[1].to_numpy()
        yield pa.record_batch(
            [[array.tobytes()] for array in arrays], ["bins", "labels"]
        )


def unpack(
    thresholds: Sequence[Sequence[float]], packed: Iterable[tuple[bytes, bytes]]
) -> Iterator[Block]:
    """Deserialize rows from ``pack`` and concatenate them into blocks. Residuals are initialized to the labels."""
    for chunk in batched(packed, _BATCHES_PER_BLOCK):
        bins = [
            np.frombuffer(buffer, _bin_dtype(thresholds)).reshape(len(thresholds), -1)
            for buffer, _ in chunk
        ]
        yield np.hstack(bins), np.concatenate(
            [np.frombuffer(labels) for _, labels in chunk]
        )


def histograms(
    splits: Sequence[Split], nodes: Sequence[int], width: int, block: Block
) -> np.ndarray:
    """Compute row counts and residual sums by feature and bin for each of ``nodes``."""
    bins, _ = block
    node_ids = _route_to_nodes(splits, bins)
    node_histograms = np.zeros((len(nodes), 2, len(bins), width))
    for node, (counts, sums) in zip(nodes, node_histograms):
        node_bins, residuals = (
            _take_rows(block, np.flatnonzero(node_ids == node)) if splits else block
        )
        for feature, feature_bins in enumerate(node_bins):
            indices = feature_bins.astype(np.intp)
            counts[feature], sums[feature] = np.bincount(
                indices, None, width
            ), np.bincount(indices, residuals, width)
    return node_histograms


def take_off(tree: Tree, block: Block) -> Block:
    """Return the block with the tree's predictions subtracted from its residuals. Thresholds must be bin indices."""
    (splits, values), (bins, residuals) = tree, block
    return bins, residuals - np.take(values, _route_to_nodes(splits, bins), mode="clip")


def squared_error(block: Block) -> np.ndarray:
    """Return the sum of squared residuals and the row count."""
    _, residuals = block
    return np.array([np.square(residuals).sum(), len(residuals)])


def predict(trees: Sequence[Tree], vectors: pa.ListArray) -> pa.Array:
    """Return the sum of all trees' predictions for each feature vector."""
    features = _to_feature_major(vectors)
    predictions = np.zeros(len(vectors))
    for splits, values in trees:
        predictions += np.take(values, _route_to_nodes(splits, features), mode="clip")
    return pa.array(predictions)


def _take_rows(block: Block, row_indices: np.ndarray) -> Block:
    """Select rows of a block by index. The indices are known to be valid, and clipping is cheaper than bounds checks."""
    bins, residuals = block
    return bins.take(row_indices, axis=1, mode="clip"), residuals.take(
        row_indices, mode="clip"
    )


def _route_to_nodes(splits: Sequence[Split], features: np.ndarray) -> np.ndarray:
    """Return the leaf node ID for each row."""
    node_ids = np.zeros(features.shape[1], np.min_scalar_type(2 * len(splits)))
    for split_index, (node, feature, threshold) in enumerate(splits):
        left_child_offset = node_ids.dtype.type(2 * split_index + 1 - node)
        node_ids += (node_ids == node) * (
            left_child_offset + (features[feature] > threshold)
        )
    return node_ids


def _to_feature_major(vectors: pa.ListArray) -> np.ndarray:
    return np.ascontiguousarray(
        vectors.flatten().to_numpy().reshape(len(vectors), -1).T
    )


def _bin_dtype(thresholds: Sequence[Sequence[float]]) -> np.dtype:
    return np.min_scalar_type(max(map(len, thresholds)))
