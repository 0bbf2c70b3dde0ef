"""Test that the large-table random forest plan follows MLlib's algorithm without storing per-row, per-tree state."""

import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.sql import functions as F

from millrace.errors import InputError
from millrace.ml import forest_blocks, histogram_forest
from millrace.ml.features import learn_feature_rules
from millrace.ml.histogram_boosting import split_thresholds
from millrace.ml.models import (
    ForestSettings,
    score_after_reload,
    train_forest,
    prepare_training_rows,
)
from millrace.plans.churn.model import fit_features, score_subscribers
from millrace.plans.churn.subscribers import cast_subscribers
from millrace.streaming.base import read_file_stream
from millrace.streaming.churn import ChurnScoring
from tests.support import collect_rows

SMALL_FOREST = ForestSettings(trees=20, depth=3)


@pytest.fixture(scope="module")
def rows(spark):
    """Data where the probability of label 1 increases with ``price`` and ``kind``, both of which contain nulls."""

    def random_int(seed, upper_bound):
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(upper_bound))

    return spark.range(6_000).select(
        "id",
        F.when(random_int(0, 20) > 0, random_int(1, 1_000) / 10).alias("price"),
        F.when(random_int(2, 20) > 0, random_int(3, 4).cast("string")).alias("kind"),
        F.lit(1.0).alias("single"),
        (random_int(4, 4_000) < random_int(1, 1_000) + 400 * random_int(3, 4))
        .cast("int")
        .alias("label"),
    )


@pytest.fixture(scope="module")
def features(rows):
    return learn_feature_rules(rows, ["price", "single"], ["kind"], one_hot=True)


def train_histogram_forest(rows, features, settings=SMALL_FOREST):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(histogram_forest, "_MOST_STORED_ROWS_TIMES_TREES", 0)
        patch.setattr(
            RandomForestClassifier,
            "fit",
            lambda *_: pytest.fail("MLlib was asked to fit a large table"),
        )
        return train_forest(rows, "id", "label", features, settings)


def test_histogram_forest_bounds_bytes_per_row_and_partition(spark, monkeypatch):
    partition_bytes = []
    next_levels = histogram_forest._next_levels

    def record_partition_bytes(blocks, *args):
        partition_bytes.extend(
            blocks.mapPartitions(
                lambda part: [sum(len(cell) for block in part for cell in block)]
            ).collect()
        )
        return next_levels(blocks, *args)

    monkeypatch.setattr(
        RandomForestClassifier,
        "fit",
        lambda *_: pytest.fail("MLlib was asked to fit a large table"),
    )
    monkeypatch.setattr(histogram_forest, "_next_levels", record_partition_bytes)
    monkeypatch.setattr(histogram_forest, "_TASK_BYTES", 500_000)
    df = spark.range(700_000).withColumn("label", F.col("id") % 2)
    train_forest(
        df, "id", "label", learn_feature_rules(df, ["id"], []), ForestSettings(depth=1)
    )
    assert sum(partition_bytes) == 700_000 * 10 and max(partition_bytes) < 1_000_000


def test_tree_matches_mllib_without_sampling(rows, features, monkeypatch):
    df = prepare_training_rows(rows, "id", "label", features).frame.withColumn(
        "weight", 0.7 + 1.13 * F.col("_label")
    )
    estimator = DecisionTreeClassifier(
        featuresCol="_features",
        labelCol="_label",
        weightCol="weight",
        maxDepth=6,
        minInstancesPerNode=40,
        seed=1,
    )
    expected = estimator.fit(df).transform(df).collect()
    feature_values = pa.array([row["_figures"] for row in expected])
    batch = pa.record_batch(
        [feature_values, [row["_label"] for row in expected], [0] * len(expected)],
        ["x", "y", "draw"],
    )
    monkeypatch.setattr(
        forest_blocks,
        "times_drawn",
        lambda draws, *_: (np.ones(len(block)) for block in draws),
    )
    monkeypatch.setattr(
        forest_blocks,
        "candidates",
        lambda _, __, depth: np.tile(np.arange(6), (2**depth, 1)),
    )
    thresholds = split_thresholds(df, estimator)
    levels = []
    params = forest_blocks.Growth(
        np.array([len(edges) + 1 for edges in thresholds]), np.array([0.7, 1.83]), 40, 1
    )
    blocks = [
        [cell[0].as_py() for cell in block]
        for block in forest_blocks.pack(thresholds, [batch[:99], batch[99:]])
    ]
    for _ in range(6):
        ((tree, counts),) = forest_blocks.histograms(params, [levels], blocks)
        level, weights = forest_blocks.next_level(params, tree, levels, counts)
        levels.append(level)
    probabilities = forest_blocks.leaf_probabilities(weights)
    actual = forest_blocks.predict(
        feature_values, thresholds, *np.hstack(levels)[:, None], [probabilities]
    )
    assert actual.to_pylist() == pytest.approx(
        [row.probability[1] for row in expected], abs=1e-12
    )


def test_poisson_bootstrap_is_independent_per_tree():
    draws = np.random.default_rng(0).integers(2**64, size=200_000, dtype=np.uint64)
    samples = np.array(
        [next(forest_blocks.times_drawn([draws], 42, tree)) for tree in range(20)]
    )
    assert samples.mean(axis=1) == pytest.approx(1, abs=0.01)
    assert (samples == 0).mean(axis=1) == pytest.approx(np.exp(-1), abs=0.01)
    assert np.cov(samples) == pytest.approx(np.eye(20), abs=0.02)


def test_histogram_forest_matches_mllib_within_sampling_noise(rows, features):
    settings = ForestSettings(depth=4)
    mllib_scored = train_forest(rows, "id", "label", features, settings).score(
        rows, "a"
    )
    scored = train_histogram_forest(rows, features, settings).score(mllib_scored, "b")
    mean_abs_diff, correlation = scored.agg(
        F.avg(F.abs(F.col("a") - F.col("b"))), F.corr("a", "b")
    ).first()
    assert mean_abs_diff < 0.01 and correlation > 0.998


def test_histogram_forest_is_independent_of_row_order_and_partitioning(
    rows, features, monkeypatch
):
    expected = sorted(
        collect_rows(
            train_histogram_forest(rows, features).score(rows, "p").select("id", "p")
        )
    )
    monkeypatch.setattr(histogram_forest, "_TASK_BYTES", 8_000)
    model = train_histogram_forest(rows.orderBy("price").repartition(3), features)
    assert sorted(collect_rows(model.score(rows, "p").select("id", "p"))) == expected


def test_reloaded_histogram_forest_scores_nulls_and_unseen_values(
    spark, rows, features, tmp_path
):
    test_data = [
        (0, 1.0, "0", 1.0),
        (1, 99.0, "3", 1.0),
        (2, None, None, None),
        (3, 1e9, "unseen", 2.0),
    ]
    model = train_histogram_forest(rows, features)
    test_data = spark.createDataFrame(test_data, ["id", "price", "kind", "single"])
    scored = sorted(score_after_reload(model, str(tmp_path), test_data, "p").collect())
    assert [row.reload_matches and 0 <= row.p <= 1 for row in scored] == [True] * 4
    assert scored[0].p < 0.5 < scored[1].p


def test_histogram_forest_streaming_scores_match_batch_after_restart(
    spark, rows, tmp_path
):
    schema = "customer_id string, contract string, monthly_charges string, churn string"
    string_df = rows.select(
        *(F.col(name).cast("string") for name in ("id", "kind", "price", "label"))
    )
    raw_df = string_df.toDF("customer_id", "contract", "monthly_charges", "churn")
    train_df = cast_subscribers(raw_df)
    model = train_histogram_forest(
        train_df.withColumnRenamed("customer_id", "id"), fit_features(train_df)
    )
    job = ChurnScoring(spark, str(tmp_path / "job"))
    input_dir = str(tmp_path / "inbox")
    for label, get_model in (
        ("0", lambda: model),
        ("1", lambda: pytest.fail("the restart trained a new model")),
    ):
        raw_df.filter(F.col("churn") == label).write.mode("append").parquet(input_dir)
        job.start(
            read_file_stream(spark, input_dir, schema), get_model
        ).awaitTermination()
    assert sorted(collect_rows(job.current())) == sorted(
        collect_rows(score_subscribers(raw_df, model))
    )


def test_histogram_forest_rejects_invalid_labels(rows, features):
    with pytest.raises(InputError, match="5 training rows"):
        train_histogram_forest(
            rows.withColumn("label", F.when(F.col("id") >= 5, F.col("label"))), features
        )


def test_forest_executor_code_unpickles_without_package_installed(monkeypatch):
    pickled = cloudpickle.dumps(
        (forest_blocks.candidates, forest_blocks.Growth(np.ones(10), np.ones(2), 3, -1))
    )
    for name in ("millrace", "millrace.ml", forest_blocks.__name__):
        monkeypatch.setitem(sys.modules, name, None)
    candidates, params = cloudpickle.loads(pickled)
    assert [len(set(node)) for node in candidates(params, 0, 3)] == [4] * 8
