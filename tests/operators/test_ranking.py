import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from millrace.operators.ranking import (
    latest_per_key,
    top_n,
    top_n_per_group,
    with_row_number,
    with_running_total,
)
from millrace.workspace import measure
from tests.support import assert_rows_equal, get_executed_plan, collect_rows, settings


@pytest.mark.usefixtures("either_plan")
def test_running_totals_match_python_reference(spark):
    rng = random.Random(3)
    groups = {
        key: [rng.randrange(4) for _ in range(size)]
        for key, size in {"hot": 900, None: 40, "one": 1}.items()
    }
    groups["weight at one end"] = [0] * 600 + [5]
    rows = [
        (key, step, weight)
        for key, weights in groups.items()
        for step, weight in enumerate(weights)
    ]
    table = measure(
        spark.createDataFrame(
            rng.sample(rows, len(rows)), "key string, step int, weight long"
        )
    )
    expected = [
        (key, step, weights[step], running_total - weights[step], sum(weights))
        for key, weights in groups.items()
        for step, running_total in enumerate(accumulate(weights))
    ]
    assert_rows_equal(
        with_running_total(table, ["key"], ["step"], F.col("weight")).frame, expected
    )


@pytest.mark.usefixtures("either_plan")
def test_row_numbers_respect_sort_direction_null_order_and_code_points(spark):
    ordered = [
        (9, "b"),
        (5, "B"),
        (5, "a"),
        (5, "\N{HALFWIDTH WHITE CIRCLE}"),
        (5, "\N{SEEDLING}"),
        (5, None),
        (1, ""),
    ]
    df = spark.createDataFrame(ordered[::-1], "score int, name string")
    ranked_df = with_row_number(df, [F.desc("score"), F.asc_nulls_last("name")])
    assert_rows_equal(
        ranked_df,
        [(*row, row_number) for row_number, row in enumerate(ordered, start=1)],
    )


@pytest.mark.usefixtures("large_table_plans")
def test_row_numbering_distributes_large_group_across_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        ranked_df = with_row_number(spark.range(20_000), ["id"]).withColumn(
            "task", F.spark_partition_id()
        )
        per_task = (
            ranked_df.groupBy("task")
            .agg(F.count("*"), F.bool_and(F.col("place") == F.col("id") + 1))
            .collect()
        )
    assert all(is_correct and row_count < 7000 for _, row_count, is_correct in per_task)


def test_top_n_applies_limit_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).select((F.col("id") % 2).alias("key"), "id")
    overall_df = top_n(df, [F.desc("id")], 2)
    per_key_df = top_n_per_group(df, ["key"], [F.desc("id")], 2)
    assert "TakeOrderedAndProject" in get_executed_plan(
        overall_df
    ) and ", Partial" in get_executed_plan(per_key_df)
    assert collect_rows(overall_df) == [(1, 99, 1), (0, 98, 2)]
    assert_rows_equal(per_key_df, [(1, 99, 1), (1, 97, 2), (0, 98, 1), (0, 96, 2)])


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    versions = [("old", 1, 1, 9), (None, 1, 2, 2), ("tied", 1, 2, 1)]
    df = spark.createDataFrame(versions, "x string, k int, a int, b int")
    assert collect_rows(latest_per_key(df, ["k"], ["a", "b"])) == [(None, 1, 2, 2)]
