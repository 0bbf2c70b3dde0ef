import math

import pytest
from pyspark.sql import functions as F

from millrace.ml import splits
from millrace.ml.splits import (
    balanced_weights,
    get_test_set,
    random_split,
    stratified_split,
)
from millrace.plans.churn.queries import churn_stratified_split
from millrace.plans.orders.queries import sales_random_split
from millrace.plans.orders.sql import OUTLIER_FREE_ORDERS
from tests.support import run_duckdb, get_executed_plan, collect_rows


def collect_holdout_ids(split_df):
    return {row.id for row in get_test_set(split_df).collect()}


@pytest.mark.parametrize("rows", [0, 1, 5, 6, 1234])
def test_random_split_holds_out_twenty_percent_rounded_up(spark, rows):
    split_df = random_split(spark.range(rows), "id")
    assert (split_df.count(), len(collect_holdout_ids(split_df))) == (
        rows,
        math.ceil(rows / 5),
    )


def test_random_split_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(2000)
    split_df = random_split(df, "id")
    assert "Exchange" not in get_executed_plan(split_df)
    assert collect_holdout_ids(split_df) == collect_holdout_ids(
        random_split(df.orderBy(F.desc("id")).repartition(7), "id")
    )
    assert (
        len(
            collect_holdout_ids(split_df)
            & collect_holdout_ids(random_split(df, "id", seed=43))
        )
        < 120
    )


def test_hash_collisions_at_cutoff_do_not_change_holdout_size(spark, monkeypatch):
    monkeypatch.setattr(splits, "_SURPLUS_HASH_BITS", 61)
    assert len(collect_holdout_ids(random_split(spark.range(1000), "id"))) == 200


@pytest.mark.parametrize(
    ("positives", "negatives", "wanted"),
    [(25, 75, 5), (5, 15, 1), (3, 21, 1), (1, 1, 1), (0, 9, 0)],
)
def test_stratified_split_preserves_class_proportions_rounding_half_up(
    spark, positives, negatives, wanted
):
    df = spark.range(positives + negatives).withColumn(
        "label", (F.col("id") < positives).cast("int")
    )
    test_ids = collect_holdout_ids(stratified_split(df, "id", "label"))
    assert (len(test_ids), sum(i < positives for i in test_ids)) == (
        math.ceil((positives + negatives) / 5),
        wanted,
    )


def test_weights_balance_observed_classes(spark):
    labels = spark.createDataFrame([(1,), (0,), (0,), (0,)], "label int")
    assert collect_rows(labels.select(balanced_weights(labels, "label"))) == [
        (2,),
        *[(2 / 3,)] * 3,
    ]
    assert collect_rows(
        labels.select(balanced_weights(labels.filter("label = 0"), "label"))
    ) == [(None,), *[(1,)] * 3]


def test_sales_split_is_independent_of_order_id_and_amount(spark, tables):
    split_by_id = dict(sales_random_split(spark, tables).collect())
    amounts = dict(
        run_duckdb(tables, OUTLIER_FREE_ORDERS).select("order_id, amount").fetchall()
    )
    assert split_by_id.keys() == amounts.keys()
    assert list(split_by_id.values()).count("test") == math.ceil(len(split_by_id) / 5)
    for sorted_ids in (sorted(amounts), sorted(amounts, key=amounts.get)):
        lower_half = [
            split_by_id[order_id] for order_id in sorted_ids[: len(sorted_ids) // 2]
        ]
        assert 0.18 < lower_half.count("test") / len(lower_half) < 0.22


def test_churn_split_balances_training_class_weights(spark, tables):
    train_rows = [
        row
        for row in churn_stratified_split(spark, tables).collect()
        if row.split == "train"
    ]
    for label in (0, 1):
        assert sum(
            row.class_weight for row in train_rows if row.label == label
        ) == pytest.approx(len(train_rows) / 2)
