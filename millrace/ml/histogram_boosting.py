"""Histogram-based gradient boosting for large tables. Builds the same trees as MLlib from packed rows.

MLlib holds several objects per row and allocates new ones in every round, which on a large table costs far more than
computing the histograms. Here a row is one byte per feature plus its residual. Each tree level is one Spark job that
aggregates residuals by node, feature and bin; only those aggregates reach the driver, which selects the splits.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import count, groupby
from operator import add
from typing import NamedTuple

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml import Transformer
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.param import Param, Params
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from millrace.ml import tree_blocks
from millrace.ml.tree_blocks import Block, Tree
from millrace.workspace import Measured

cloudpickle.register_pickle_by_value(tree_blocks)

# All nodes of a level are aggregated in one pass. Deeper trees need MLlib, which processes nodes in groups.
_MAX_DEPTH = 8
_TASK_BYTES = 64 << 20
_TASKS_PER_SUM = 64
_ROUNDS_PER_CHECKPOINT = 25
# Blocks are already bytes. A serialized storage level would compress them every round and decompress them every level.
_BLOCK_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER


class BoostingRound(NamedTuple):
    """One round's tree, with values already scaled by its weight, and the RMSE of each table after that round."""

    tree: Tree
    errors: tuple[float, ...]


class BoostedTrees(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A pipeline stage that adds ``_score``, the sum of its trees' predictions for ``_figures``."""

    trees = Param(Params._dummy(), "trees", "the splits and node values of each tree")

    @classmethod
    def of(cls, trees: Sequence[Tree]) -> "BoostedTrees":
        return cls()._set(trees=trees)

    @property
    def getNumTrees(self) -> int:
        """The number of trees, named to match MLlib's ensemble models."""
        return len(self.getOrDefault(self.trees))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = self.getOrDefault(self.trees)
        predict = tree_blocks.predict
        score_udf = F.arrow_udf(lambda vectors: predict(trees, vectors), "double")
        return dataset.withColumn("_score", score_udf("_figures"))


def should_use_histogram_boosting(
    rows: Measured, learner: DecisionTreeRegressor
) -> bool:
    """Return whether to use histogram boosting. MLlib is faster on small tables, as it needs no Python workers."""
    return not rows.fits_one_task and learner.getMaxDepth() <= _MAX_DEPTH


def boosting_rounds(
    tables: Sequence[Measured], learner: DecisionTreeRegressor, learning_rate: float
) -> Iterator[BoostingRound]:
    """Lazily fit one tree per iteration to the residuals of the first table. Any other tables are only evaluated.

    The tables come from ``prepare_training_rows``, and ``learner`` supplies the depth, leaf size, bins and seed. The
    first tree has weight 1 and later trees have weight ``learning_rate``. Close the iterator to free executor memory.
    """
    thresholds = split_thresholds(tables[0].frame, learner)
    shape = (2, len(thresholds), max(map(len, thresholds)) + 1)
    num_tables = len(tables)
    histograms = tree_blocks.histograms
    squared_error = tree_blocks.squared_error

    def compute_errors_and_root(table_index: int, block: Block) -> np.ndarray:
        errors = np.outer(np.arange(num_tables) == table_index, squared_error(block))
        return np.append(
            errors,
            np.zeros(shape) if table_index else histograms([], [0], shape[-1], block),
        )

    blocks = _pack_blocks(tables, thresholds).persist(_BLOCK_STORAGE)
    try:
        root = _sum_over_blocks(blocks, compute_errors_and_root)[2 * num_tables :]
        for round_number in count(1):
            splits, means = _grow(blocks, root.reshape(shape), learner)
            values = [
                mean * (1.0 if round_number == 1 else learning_rate) for mean in means
            ]
            previous_blocks, blocks = blocks, blocks.mapValues(
                partial(tree_blocks.take_off, (splits, values))
            )
            blocks.persist(_BLOCK_STORAGE)
            if round_number % _ROUNDS_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            errors, root = np.split(
                _sum_over_blocks(blocks, compute_errors_and_root), [2 * num_tables]
            )
            previous_blocks.unpersist()
            tree = [
                (node, feature, thresholds[feature][split_bin])
                for node, feature, split_bin in splits
            ], values
            yield BoostingRound(
                tree,
                tuple(math.sqrt(sse / n) for sse, n in errors.reshape(num_tables, 2)),
            )
    finally:
        blocks.unpersist()


def split_thresholds(
    rows: DataFrame, learner: DecisionTreeRegressor | RandomForestClassifier
) -> list[list[float]]:
    """Return MLlib's candidate split thresholds for each feature, so both implementations produce the same model."""
    jvm = rows.sparkSession._jvm

    def get_scala_object(name: str) -> JavaObject:
        return getattr(getattr(jvm, f"org.apache.spark.ml.{name}$"), "MODULE$")

    # PySpark has no wrapper for this first step of fitting.
    learner._transfer_params_to_java()
    instances = get_scala_object("util.DatasetUtils").extractInstances(
        learner._java_obj, rows._jdf, jvm.scala.Option.empty()
    )
    strategy = jvm.org.apache.spark.mllib.tree.configuration.Strategy.defaultStrategy(
        "Regression"
    )
    strategy.setMaxBins(learner.getMaxBins())
    metadata = get_scala_object("tree.impl.DecisionTreeMetadata").buildMetadata(
        instances, strategy
    )
    splits = get_scala_object("tree.impl.RandomForest").findSplits(
        instances, metadata, learner.getSeed()
    )
    return [
        [split.threshold() for split in feature_splits] for feature_splits in splits
    ]


def _pack_blocks(
    tables: Sequence[Measured], thresholds: Sequence[Sequence[float]]
) -> RDD[tuple[int, Block]]:
    """Pack rows into (table index, block) pairs across even, size-bounded partitions, a multiple of the core count."""
    cores = tables[0].frame.sparkSession.sparkContext.defaultParallelism
    size_bytes = sum(table.rows for table in tables) * (
        len(thresholds) + np.dtype(float).itemsize
    )
    input_dfs = (table.frame.select("_figures", "_label") for table in tables)
    pack = partial(tree_blocks.pack, thresholds)
    unpack = partial(tree_blocks.unpack, thresholds)
    packed_dfs = (
        df.dropna(subset="_label").mapInArrow(pack, tree_blocks.PACKED_SCHEMA)
        for df in input_dfs
    )
    combined_df = reduce(
        DataFrame.union,
        (df.withColumn("side", F.lit(i)) for i, df in enumerate(packed_dfs)),
    )

    def to_blocks(rows: Iterable[Row]) -> Iterator[tuple[int, Block]]:
        for table_index, table_rows in groupby(rows, lambda row: row.side):
            yield from (
                (table_index, block)
                for block in unpack((row.bins, row.labels) for row in table_rows)
            )

    return combined_df.repartition(
        cores * math.ceil(size_bytes / (cores * _TASK_BYTES))
    ).rdd.mapPartitions(to_blocks)


def _sum_over_blocks(
    blocks: RDD[tuple[int, Block]], stats_fn: Callable[[int, Block], np.ndarray]
) -> np.ndarray:
    """Sum ``stats_fn`` over all blocks, using a multi-level tree reduction when there are many partitions."""
    reduce_depth = max(
        1, math.ceil(math.log(blocks.getNumPartitions(), _TASKS_PER_SUM))
    )
    return blocks.map(lambda keyed_block: stats_fn(*keyed_block)).treeReduce(
        add, reduce_depth
    )


def _grow(
    blocks: RDD[tuple[int, Block]], root: np.ndarray, learner: DecisionTreeRegressor
) -> Tree:
    """Grow a tree level by level on the first table. Its thresholds are bin indices and its values mean residuals."""
    train_blocks = blocks.filter(lambda keyed_block: keyed_block[0] == 0)
    splits = []
    means = [float(root[1, 0].sum() / root[0, 0].sum())]
    level = {0: root}
    for depth in range(1, learner.getMaxDepth() + 1):
        split_nodes = []
        for node, histogram in level.items():
            if best_split := _find_best_split(
                histogram, learner.getMinInstancesPerNode()
            ):
                feature, split_bin = best_split
                left, right = (
                    side.sum(axis=1)
                    for side in np.split(histogram[:, feature], [split_bin + 1], axis=1)
                )
                children = len(means), len(means) + 1
                split_nodes.append(
                    (node, *(children if left[0] <= right[0] else reversed(children)))
                )
                splits.append((node, feature, split_bin))
                means += [
                    float(residual_sum / row_count)
                    for row_count, residual_sum in (left, right)
                ]
        if depth == learner.getMaxDepth() or not split_nodes:
            break
        # Histogram subtraction: aggregate only the smaller child and derive its sibling from the parent.
        histogram_fn = partial(
            tree_blocks.histograms,
            splits,
            [smaller for _, smaller, _ in split_nodes],
            root.shape[-1],
        )
        parents, level = level, {}
        for (node, smaller, larger), smaller_hist in zip(
            split_nodes,
            _sum_over_blocks(train_blocks, lambda _, block: histogram_fn(block)),
        ):
            larger_hist = parents[node] - smaller_hist
            level[smaller], level[larger] = smaller_hist, np.where(
                larger_hist[0] > 0, larger_hist, 0.0
            )
    return splits, means


def _find_best_split(
    histogram: np.ndarray, min_leaf_rows: int
) -> tuple[int, int] | None:
    """Return the (feature, last left bin) that most reduces squared error, the first on a tie, or None if none does."""
    cumulative = histogram.cumsum(axis=-1)
    (left_rows, left_sums), (right_rows, right_sums) = (
        cumulative,
        cumulative[..., -1:] - cumulative,
    )
    mean_diffs = left_sums / np.maximum(left_rows, 1) - right_sums / np.maximum(
        right_rows, 1
    )
    gains = np.where(
        np.minimum(left_rows, right_rows) >= min_leaf_rows,
        left_rows * right_rows * mean_diffs**2,
        0.0,
    )
    return divmod(int(gains.argmax()), gains.shape[1]) if gains.max() > 0 else None
