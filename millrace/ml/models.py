"""Tree models bundled with their preprocessing, so they can score raw rows."""

import math
from contextlib import closing
from dataclasses import dataclass
from fractions import Fraction
from itertools import islice

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.errors import InputError
from millrace.functions.names import column
from millrace.ml import histogram_boosting, histogram_forest
from millrace.ml.features import FeatureRules
from millrace.ml.splits import SEED, balanced_weights
from millrace.sources.snapshots import Snapshots, make_timestamp_name
from millrace.workspace import (
    Measured,
    run_concurrently,
    measure,
    repartition_small_input,
)

RELOAD_TOLERANCE = 1e-8
VALIDATION_FRACTION = Fraction(1, 10)

# Small training sets use a few small partitions; larger ones use as many large partitions as needed.
_SMALL_PARTITIONS = 8
_SMALL_PARTITION_ROWS = 2_000
_LARGE_PARTITION_ROWS = 250_000
# A random forest task reads about 13 bytes per row per tree, so this limit corresponds to a 200 MB partition.
_PARTITION_ROWS_TIMES_TREES = 15_000_000
# It also reads about 8 bytes per row per feature, even for sparse vectors, so this limit adds another 200 MB.
_PARTITION_ROWS_TIMES_FEATURES = 25_000_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters."""

    trees: int = 300
    depth: int = 10
    min_leaf_rows: int = 3
    seed: int = SEED


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient-boosted regression hyperparameters. ``rate`` is the learning rate for every tree after the first."""

    max_rounds: int = 150
    rate: float = 0.1
    depth: int = 5
    min_leaf_rows: int = 20
    bins: int = 255
    seed: int = SEED

    @property
    def tree_options(self) -> dict[str, str | int]:
        """The MLlib parameters for fitting one tree to the output of ``prepare_training_rows``."""
        return {
            "featuresCol": "_features",
            "labelCol": "_label",
            "predictionCol": "_score",
            "maxDepth": self.depth,
            "minInstancesPerNode": self.min_leaf_rows,
            "maxBins": self.bins,
            "seed": self.seed,
        }


@dataclass(frozen=True)
class TabularModel:
    """Fitted preprocessing and the fitted MLlib stages that follow it."""

    features: FeatureRules
    stages: PipelineModel

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction, or for a classifier the probability of label 1, to a batch or streaming DataFrame."""
        scored_df = self.stages.transform(
            _with_features(self.features.with_codes(df), self.features)
        )
        score = (
            vector_to_array(F.col("_probability"))[1]
            if "_probability" in scored_df.columns
            else F.col("_score")
        )
        return scored_df.select(*map(column, df.columns), score.alias(output_col))

    def save(self, path: str) -> None:
        """Save the stages and preprocessing under ``path`` as a new version, visible only once both are written."""
        version = make_timestamp_name()
        self.stages.save(f"{path}/stages/{version}")
        self.features.save(f"{path}/features/{version}")

    @staticmethod
    def versions(spark: SparkSession, path: str) -> list[str]:
        """List the versions saved at ``path``, oldest first."""
        return Snapshots(spark, f"{path}/features").names()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TabularModel":
        """Load the latest saved version. The training data is not required."""
        versions = cls.versions(spark, path)
        if not versions:
            raise InputError(f"no model is saved at {path}")
        features, stages = run_concurrently(
            spark,
            lambda: FeatureRules.load(spark, f"{path}/features/{versions[-1]}"),
            lambda: PipelineModel.load(f"{path}/stages/{versions[-1]}"),
        )
        return cls(features, stages)


def score_after_reload(
    model: TabularModel, path: str, df: DataFrame, output_col: str
) -> DataFrame:
    """Save the model and score with the reloaded copy. ``reload_matches`` flags rows where the original agrees."""
    model.save(path)
    scored_df = TabularModel.load(df.sparkSession, path).score(
        model.score(repartition_small_input(df), "_original"), output_col
    )
    scores_match = F.abs(F.col(output_col) - F.col("_original")) <= RELOAD_TOLERANCE
    return scored_df.withColumn("reload_matches", scores_match).drop("_original")


def train_forest(
    train_df: DataFrame,
    key: str,
    label: str,
    features: FeatureRules,
    settings: ForestSettings = ForestSettings(),
) -> TabularModel:
    """Fit a class-balanced random forest for a 0/1 ``label``."""
    rows_per_partition = min(
        _LARGE_PARTITION_ROWS,
        math.ceil(_PARTITION_ROWS_TIMES_TREES / max(settings.trees, 1)),
        math.ceil(_PARTITION_ROWS_TIMES_FEATURES / max(features.size, 1)),
    )
    rows = prepare_training_rows(train_df, key, label, features, rows_per_partition)
    if constant_model := _fit_constant_model(rows, features):
        return constant_model
    forest = RandomForestClassifier(
        featuresCol="_features",
        labelCol="_label",
        rawPredictionCol="",
        predictionCol="",
        probabilityCol="_probability",
        numTrees=settings.trees,
        maxDepth=settings.depth,
        minInstancesPerNode=settings.min_leaf_rows,
        featureSubsetStrategy="sqrt",
        # Cache each row's node ID to avoid traversing every tree from the root at each level.
        cacheNodeIds=True,
        seed=settings.seed,
    )
    if histogram_forest.should_use_histogram_forest(rows, features.size, forest):
        return TabularModel(
            features, PipelineModel([histogram_forest.grow_forest(rows, forest)])
        )
    weighted_df = rows.frame.withColumn(
        "_weight", balanced_weights(rows.frame, "_label")
    )
    return TabularModel(
        features, PipelineModel([forest.setWeightCol("_weight").fit(weighted_df)])
    )


def train_boosted_trees(
    train_df: DataFrame,
    key: str,
    target: str,
    features: FeatureRules,
    settings: BoostingSettings = BoostingSettings(),
) -> TabularModel:
    """Fit ``max_rounds`` gradient-boosted regression trees for a numeric ``target``, on all training rows."""
    rows = prepare_training_rows(train_df, key, target, features)
    if constant_model := _fit_constant_model(rows, features):
        return constant_model
    learner = DecisionTreeRegressor(**settings.tree_options)
    if histogram_boosting.should_use_histogram_boosting(rows, learner):
        with closing(
            histogram_boosting.boosting_rounds([rows], learner, settings.rate)
        ) as rounds:
            trees = [
                boosting_round.tree
                for boosting_round in islice(rounds, settings.max_rounds)
            ]
        return TabularModel(
            features, PipelineModel([histogram_boosting.BoostedTrees.of(trees)])
        )
    # MLlib fits a tree to the gradient of the squared error, which is twice the residual.
    gbt = GBTRegressor(
        maxIter=settings.max_rounds, stepSize=settings.rate / 2, **settings.tree_options
    )
    return TabularModel(features, PipelineModel([gbt.fit(rows.frame)]))


def prepare_training_rows(
    train_df: DataFrame,
    key: str,
    label: str,
    features: FeatureRules,
    rows_per_partition: int = _LARGE_PARTITION_ROWS,
) -> Measured:
    """Checkpoint rows in a deterministic layout, with the ``_key``, ``_label`` and ``_features`` that estimators read.

    MLlib samples by partition and row position. Partitioning and sort order depend only on the data, so a seed gives
    the same model for any cluster or file layout, and a task retried after executor loss sees the same input.
    """
    inputs = features.inputs()
    key_and_label = [
        column(key).alias("_key"),
        column(label).cast("double").alias("_label"),
    ]
    encoded_df = features.with_codes(train_df).select(*inputs, *key_and_label)
    row_count = train_df.count()
    min_partitions = min(_SMALL_PARTITIONS, row_count // _SMALL_PARTITION_ROWS + 1)
    num_partitions = max(min_partitions, math.ceil(row_count / rows_per_partition))
    # Similar rows reach the same nodes, so sorting them together also improves CPU cache locality.
    checkpoint = measure(
        encoded_df.repartition(num_partitions, "_key").sortWithinPartitions(
            *inputs, "_key", "_label"
        )
    )
    return checkpoint.derive(
        _with_features(checkpoint.frame, features).select(
            "_key", "_label", "_features", "_figures"
        )
    )


def _with_features(encoded_df: DataFrame, features: FeatureRules) -> DataFrame:
    """Add MLlib's ``_features`` vector and the histogram models' ``_figures`` array. Spark prunes the unused one."""
    return encoded_df.withColumns(
        {"_features": features.vector(), "_figures": features.array()}
    )


def _fit_constant_model(rows: Measured, features: FeatureRules) -> TabularModel | None:
    """Return a model predicting the mean label if there are no features or the label does not vary, otherwise None."""
    mean, label_varies = rows.frame.agg(
        F.avg("_label"), F.min("_label") < F.max("_label")
    ).first()
    if label_varies and (features.numbers or features.categories):
        return None
    stage = SQLTransformer(
        statement=f"SELECT *, DOUBLE('{mean or 0.0!r}') AS _score FROM __THIS__"
    )
    return TabularModel(features, PipelineModel([stage]))
