"""Tests for small models on synthetic data. The full-size models are evaluated in ``test_held_out_accuracy``."""

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from millrace.ml.early_stopping import boosting_curve, find_stopping_round
from millrace.ml.features import learn_feature_rules
from millrace.ml.models import (
    BoostingSettings,
    ForestSettings,
    score_after_reload,
    train_boosted_trees,
    train_forest,
)
from tests.support import assert_rows_equal, collect_rows

SMALL_FOREST = ForestSettings(trees=10, depth=4)


@pytest.fixture
def rows(spark):
    """Data with label 1 for the rare category (10% of rows); ``amount`` tracks ``x`` and ``noise`` has no signal."""
    row_id = F.col("id")
    return spark.range(600).select(
        row_id,
        F.when(row_id % 50 > 0, row_id % 7).cast("double").alias("x"),
        F.when(row_id % 10 == 0, "rare")
        .when(row_id % 31 > 0, "usual")
        .alias("the.kind"),
        F.lit("same").alias("single"),
        (row_id % 10 == 0).cast("int").alias("label"),
        (row_id % 7 * 10.0).alias("amount"),
        (F.xxhash64(row_id) % 100).cast("double").alias("noise"),
    )


def train_small_forest(df, numeric=("x",), categorical=("the.kind", "single")):
    features = learn_feature_rules(df, numeric, categorical, one_hot=True)
    return train_forest(df, "id", "label", features, SMALL_FOREST)


def test_reloaded_forest_scores_raw_rows_with_nulls_and_unseen_values(
    spark, rows, tmp_path
):
    test_df = spark.createDataFrame(
        [(0, 1.0, "rare", "same"), (1, None, None, None), (2, 1e9, "unseen", "other")],
        ["id", "x", "the.kind", "single"],
    )
    rare, all_null, unseen = (
        score_after_reload(train_small_forest(rows), str(tmp_path), test_df, "p")
        .orderBy("id")
        .collect()
    )
    assert rare.p > 0.7 and all_null.p < 0.3 and 0 <= unseen.p <= 1
    assert rare.reload_matches and all_null.reload_matches and unseen.reload_matches


def test_forest_is_independent_of_row_order_and_partitioning(spark, rows):
    train_dfs = rows.coalesce(1), rows.orderBy("noise").repartition(
        spark.sparkContext.defaultParallelism + 3
    )
    single_partition, multi_partition = (
        train_small_forest(df, ["x", "noise"]).score(rows, "p") for df in train_dfs
    )
    assert_rows_equal(multi_partition, collect_rows(single_partition))


@pytest.mark.parametrize(("count", "trees"), [(600_000, 300), (60_000, 3_000)])
def test_forest_bounds_rows_times_trees_per_partition(spark, monkeypatch, count, trees):
    partition_sizes = []

    def record_partition_sizes(_, df):
        partition_sizes.extend(
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        )

    monkeypatch.setattr(RandomForestClassifier, "fit", record_partition_sizes)
    train_df = spark.range(count).withColumn("label", F.col("id") % 2)
    train_forest(
        train_df,
        "id",
        "label",
        learn_feature_rules(train_df, ["id"], []),
        ForestSettings(trees=trees),
    )
    assert sum(partition_sizes) == count and max(partition_sizes) * trees < 16_000_000


@pytest.mark.parametrize(("levels", "tasks"), [(500, 8), (10_000, 16), (20_000, 32)])
def test_forest_uses_smaller_partitions_for_high_cardinality_categories(
    spark, monkeypatch, levels, tasks
):
    partition_sizes = []

    def record_partition_sizes(_, df):
        partition_sizes.extend(
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        )

    monkeypatch.setattr(RandomForestClassifier, "fit", record_partition_sizes)
    train_df = spark.range(40_000).withColumns(
        {"kind": F.col("id") % levels, "label": F.col("id") % 2}
    )
    train_forest(
        train_df,
        "id",
        "label",
        learn_feature_rules(train_df, [], ["kind"], one_hot=True),
    )
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) * levels < 28_000_000
    assert len(partition_sizes) == tasks


@pytest.mark.parametrize(
    ("condition", "expected"), [("label = 0", 0.0), ("label = 1", 1.0), ("false", 0.0)]
)
def test_model_predicts_constant_with_fewer_than_two_classes(
    rows, tmp_path, condition, expected
):
    scored = score_after_reload(
        train_small_forest(rows.filter(condition)), str(tmp_path), rows, "p"
    )
    assert collect_rows(scored.select("p").distinct()) == [(expected,)]


def test_model_predicts_base_rate_without_features(rows):
    assert_rows_equal(
        train_small_forest(rows, (), ()).score(rows, "p").select("p").distinct(),
        [(0.1,)],
    )


def test_boosting_fits_all_trees_on_large_table(spark):
    noise_df = spark.range(10_500).withColumn(
        "noise", (F.xxhash64("id") % 100).cast("double")
    )
    model = train_boosted_trees(
        noise_df,
        "id",
        "noise",
        learn_feature_rules(noise_df, ["id"], []),
        BoostingSettings(8),
    )
    assert model.stages.stages[-1].getNumTrees == 8


def test_each_boosting_round_shrinks_residuals_by_ten_percent(spark):
    # The first stump fits the large effect. Each later stump fits the residual of the small effect exactly.
    large = F.col("id") % 2
    small = F.floor(F.col("id") / 2) % 2
    df = spark.range(400).withColumns(
        {"large": large, "small": small, "y": 100.0 * large + 10.0 * small}
    )
    features = learn_feature_rules(df, ["large", "small"], [])
    settings = BoostingSettings(max_rounds=3, depth=1)
    scored = train_boosted_trees(df, "id", "y", features, settings).score(df, "p")
    assert_rows_equal(
        scored.agg(F.sqrt(F.avg((F.col("y") - F.col("p")) ** 2))), [(4.05,)]
    )
    curve = boosting_curve(df, df, "id", "y", features, settings)
    assert_rows_equal(
        curve.select("round_no", "train_rmse"), [(1, 5.0), (2, 4.5), (3, 4.05)]
    )


@pytest.mark.parametrize(
    ("errors", "expected"),
    [
        ([5, 4, 3, 2], None),
        ([5, 5], None),
        ([5, 5, 5, 1], 3),
        ([5, 6, 4, 4, 7, 1], 5),
        ([5, 6, 4, 5, 3], None),
    ],
)
def test_find_stopping_round(errors, expected):
    assert find_stopping_round(errors, patience=2) == expected


def test_boosting_curve_fits_no_trees_after_early_stopping(rows, monkeypatch):
    fit_calls, fit = [], DecisionTreeRegressor.fit
    monkeypatch.setattr(
        DecisionTreeRegressor,
        "fit",
        lambda estimator, df: fit_calls.append(1) or fit(estimator, df),
    )
    # The validation target is the negated training target, so each additional tree must increase validation error.
    train_df = rows.filter("id % 5 = 0")
    validation_df = train_df.withColumn("noise", -F.col("noise"))
    features = learn_feature_rules(train_df, ["id"], [])
    curve = boosting_curve(
        train_df,
        validation_df,
        "id",
        "noise",
        features,
        BoostingSettings(max_rounds=15),
        patience=3,
    )
    rounds = curve.orderBy("round_no").collect()
    assert len(fit_calls) == len(rounds) == 4
    assert [row.round_no for row in rounds if row.is_best] == [len(rounds) - 3]
    assert (
        rounds[-1].train_rmse < rounds[0].train_rmse
        and rounds[0].validation_rows == 120
    )
