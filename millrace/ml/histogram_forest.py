"""Histogram-based random forest for large tables. Uses MLlib's algorithm without storing per-row, per-tree state.

MLlib stores each row's sample count and node for every tree, about 4 KB per row with 300 trees, and reads them at each
level. Here a row is one byte per feature, its label and one random number, from which both are recomputed on demand.
Each level is one Spark job: rows are counted by node and bin, and the counts are shuffled by tree to select splits.
"""

import base64
import io
import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml import Transformer
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.errors import InputError
from millrace.ml import forest_blocks
from millrace.ml.forest_blocks import Block, Growth, Level
from millrace.ml.histogram_boosting import split_thresholds
from millrace.workspace import Measured

cloudpickle.register_pickle_by_value(forest_blocks)

# MLlib stores about 13 bytes per row per tree, so this limit corresponds to 2.6 GB of executor memory.
_MOST_STORED_ROWS_TIMES_TREES = 200_000_000
# All nodes of a level are aggregated in one pass, and a feature index must fit in one byte.
_MOST_LEVELS, _MOST_FEATURES = 12, 256
_TASK_BYTES = 64 << 20


class ForestTrees(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A pipeline stage that adds ``_score``, the forest's predicted probability of label 1 for ``_figures``."""

    trees = Param(
        Params._dummy(),
        "trees",
        "the thresholds, cuts and leaves of the trees, as a base64 NumPy archive",
    )

    @classmethod
    def of(cls, **arrays: np.ndarray) -> "ForestTrees":
        np.savez_compressed(archive := io.BytesIO(), **arrays)
        return cls()._set(trees=base64.b64encode(archive.getvalue()).decode())

    def arrays(self) -> dict[str, np.ndarray]:
        """Deserialize the trees into the arrays that ``forest_blocks.predict`` expects."""
        return dict(
            np.load(io.BytesIO(base64.b64decode(self.getOrDefault(self.trees))))
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        arrays = self.arrays()
        predict = forest_blocks.predict
        score_udf = F.arrow_udf(lambda vectors: predict(vectors, **arrays), "double")
        return dataset.withColumn("_score", score_udf("_figures"))


def should_use_histogram_forest(
    rows: Measured, features: int, forest: RandomForestClassifier
) -> bool:
    """Return whether MLlib would use too much memory and the depth and feature count are within supported limits."""
    is_large = rows.rows * forest.getNumTrees() > _MOST_STORED_ROWS_TIMES_TREES
    return (
        is_large
        and 0 < forest.getMaxDepth() <= _MOST_LEVELS
        and features <= _MOST_FEATURES
    )


def grow_forest(rows: Measured, forest: RandomForestClassifier) -> ForestTrees:
    """Fit a class-balanced forest to all ``prepare_training_rows`` output, using ``forest``'s size, bins and seed."""
    class_counts = np.array(
        rows.frame.agg(
            *(F.count_if(F.col("_label") == label) for label in (0, 1))
        ).first()
    )
    if class_counts.sum() < rows.rows:
        raise InputError(
            f"{rows.rows - class_counts.sum()} training rows have a label other than 0 or 1"
        )
    thresholds = split_thresholds(rows.frame, forest)
    num_bins = np.array([len(bin_edges) + 1 for bin_edges in thresholds])
    growth = Growth(
        num_bins,
        rows.rows / (2 * class_counts),
        forest.getMinInstancesPerNode(),
        forest.getSeed(),
    )
    trees = [[] for _ in range(forest.getNumTrees())]
    blocks = _pack_blocks(rows, thresholds, growth.seed).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        for _ in range(forest.getMaxDepth()):
            new_levels = _next_levels(blocks, growth, trees)
            trees = [
                [*levels, level]
                for levels, (level, _) in zip(trees, new_levels, strict=True)
            ]
    finally:
        blocks.unpersist()
    features, split_bins = np.stack([np.hstack(levels) for levels in trees], axis=1)
    padded = np.array(
        [
            bin_edges + [math.inf] * (num_bins.max() - 1 - len(bin_edges))
            for bin_edges in thresholds
        ]
    )
    probabilities = np.array(
        [forest_blocks.leaf_probabilities(weights) for _, weights in new_levels]
    )
    return ForestTrees.of(
        thresholds=padded, features=features, cuts=split_bins, shares=probabilities
    )


def _pack_blocks(
    rows: Measured, thresholds: Sequence[Sequence[float]], seed: int
) -> RDD[Block]:
    """Pack rows into blocks across even, size-bounded partitions, a multiple of the core count."""
    cores = rows.frame.sparkSession.sparkContext.defaultParallelism
    size_bytes = rows.rows * (len(thresholds) + 1 + np.dtype(np.uint64).itemsize)
    # A row's position in the checkpointed layout depends only on the data, and is unique even with duplicate keys.
    hashed_df = rows.frame.select(
        "_figures", "_label", F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
    )
    packed_df = hashed_df.mapInArrow(
        partial(forest_blocks.pack, thresholds), forest_blocks.PACKED_SCHEMA
    )
    return packed_df.repartition(
        cores * math.ceil(size_bytes / (cores * _TASK_BYTES))
    ).rdd.map(tuple)


def _next_levels(
    blocks: RDD[Block], growth: Growth, trees: Sequence[Sequence[Level]]
) -> list[tuple[Level, np.ndarray]]:
    """Return each tree's next level and child label weights. Counts are integers, so reduce order does not matter."""
    next_level = forest_blocks.next_level

    def select_splits(
        tree_counts: tuple[int, np.ndarray],
    ) -> tuple[int, tuple[Level, np.ndarray]]:
        tree_index, counts = tree_counts
        return tree_index, next_level(growth, tree_index, trees[tree_index], counts)

    counts = blocks.mapPartitions(partial(forest_blocks.histograms, growth, trees))
    totals = counts.reduceByKey(
        forest_blocks.add_counts, min(len(trees), blocks.getNumPartitions())
    )
    return [new_level for _, new_level in sorted(totals.map(select_splits).collect())]
