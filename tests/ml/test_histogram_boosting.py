"""Test that the large-table boosting plan matches MLlib without passing the rows to MLlib for every tree."""

import sys
from contextlib import contextmanager

import pytest
from pyspark import cloudpickle
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor
from pyspark.sql import functions as F

from millrace.ml import histogram_boosting, tree_blocks
from millrace.ml.early_stopping import boosting_curve
from millrace.ml.features import learn_feature_rules
from millrace.ml.models import BoostingSettings, score_after_reload, train_boosted_trees
from millrace.workspace import SINGLE_TASK_BYTES
from tests.support import assert_rows_equal, collect_rows, settings


@contextmanager
def large_plan(spark):
    def fail_on_fit(*_):
        pytest.fail("MLlib was asked to fit a large table")

    with settings(
        spark, {SINGLE_TASK_BYTES: "0"}
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(DecisionTreeRegressor, "fit", fail_on_fit)
        patch.setattr(GBTRegressor, "fit", fail_on_fit)
        yield


@pytest.fixture(scope="module")
def rows(spark):
    """Data with nulls, a constant column and noise, large enough that MLlib approximates its split thresholds."""

    def random_int(seed, upper_bound):
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(upper_bound))

    return spark.range(70_000).select(
        "id",
        F.when(random_int(0, 20) > 0, random_int(1, 100_000) / 100 - 200).alias(
            "price"
        ),
        F.when(random_int(2, 20) > 0, random_int(3, 6).cast("string")).alias("kind"),
        F.lit(1.0).alias("single"),
        (
            random_int(1, 100_000) / 100 * random_int(3, 6)
            + random_int(4, 1_000_000) / 1_000
        ).alias("amount"),
    )


@pytest.fixture(scope="module")
def features(rows):
    return learn_feature_rules(rows, ["price", "single"], ["kind"], standardize=True)


def test_large_plan_learning_curve_matches_mllib(spark, rows, features, monkeypatch):
    monkeypatch.setattr(histogram_boosting, "_ROUNDS_PER_CHECKPOINT", 2)
    monkeypatch.setattr(histogram_boosting, "_TASKS_PER_SUM", 3)
    args = (
        rows.filter("id >= 2000"),
        rows.filter("id < 2000"),
        "id",
        "amount",
        features,
        BoostingSettings(3),
    )
    expected = collect_rows(boosting_curve(*args))
    with large_plan(spark):
        assert_rows_equal(boosting_curve(*args), expected)


def test_large_plan_grows_no_trees_after_early_stopping(
    spark, rows, features, monkeypatch
):
    rdds, grow = [], histogram_boosting._grow
    monkeypatch.setattr(
        histogram_boosting,
        "_grow",
        lambda blocks, *args: rdds.append(blocks) or grow(blocks, *args),
    )
    # A constant target leaves nothing to split on, so no round improves on the first.
    train_df, validation_df = (
        rows.filter("id < 100").withColumn("amount", F.lit(amount))
        for amount in (5.0, 7.0)
    )
    with large_plan(spark):
        curve = boosting_curve(
            train_df, validation_df, "id", "amount", features, patience=2
        )
    assert_rows_equal(
        curve,
        [
            (1, 100, 0.0, 2.0, True),
            (2, 100, 0.0, 2.0, False),
            (3, 100, 0.0, 2.0, False),
        ],
    )
    assert len(rdds) == 3 and not any(blocks.is_cached for blocks in rdds)


def test_large_plan_caches_deserialized_blocks_and_scores_without_udfs(
    spark, rows, features, monkeypatch
):
    storage_levels = []
    grow = histogram_boosting._grow

    def record_storage_level(blocks, *args):
        storage_levels.append(blocks.getStorageLevel())
        return grow(blocks, *args)

    monkeypatch.setattr(histogram_boosting, "_grow", record_storage_level)
    with large_plan(spark):
        model = train_boosted_trees(
            rows, "id", "amount", features, BoostingSettings(2, depth=1)
        )
    assert [(level.deserialized, level.useDisk) for level in storage_levels] == [
        (True, True)
    ] * 2
    assert (
        "UDF("
        not in model.score(rows, "p")._jdf.queryExecution().optimizedPlan().toString()
    )


def test_executor_code_unpickles_without_package_installed(monkeypatch):
    pickled = cloudpickle.dumps(tree_blocks)
    for name in ("millrace", "millrace.ml", tree_blocks.__name__):
        monkeypatch.setitem(sys.modules, name, None)
    assert cloudpickle.loads(pickled).squared_error((None, [3.0, 4.0])).tolist() == [
        25.0,
        2.0,
    ]


@pytest.mark.parametrize(
    "size",
    [BoostingSettings(3), BoostingSettings(2, depth=8, min_leaf_rows=150, bins=400)],
)
def test_large_plan_predictions_match_mllib(spark, rows, features, size):
    test_df = rows.filter("id < 2000").withColumn(
        "kind", F.when(F.col("id") < 50, "unseen").otherwise(F.col("kind"))
    )
    expected = collect_rows(
        train_boosted_trees(rows, "id", "amount", features, size).score(test_df, "p")
    )
    with large_plan(spark):
        model = train_boosted_trees(rows, "id", "amount", features, size)
    assert model.stages.stages[-1].getNumTrees == size.max_rounds
    assert_rows_equal(model.score(test_df, "p"), expected)


def test_large_plan_model_save_load_round_trip(spark, rows, features, tmp_path):
    with large_plan(spark):
        model = train_boosted_trees(
            rows, "id", "amount", features, BoostingSettings(2, depth=3)
        )
    scored = score_after_reload(model, str(tmp_path), rows, "p")
    assert collect_rows(
        scored.agg(F.count_if("reload_matches"), F.corr("p", "amount") > 0.8)
    ) == [(70_000, True)]
    assert not model.score(rows.filter("amount < 0"), "p").collect()
