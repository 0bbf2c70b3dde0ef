import pytest
from pyspark.sql import functions as F

from millrace.errors import DuplicateKeyError
from millrace.operators.joins import (
    join_lookup,
    join_many_to_one,
    join_sparse,
    with_group_aggregates,
)
from millrace.operators.reconcile import reconcile
from millrace.operators.upsert import upsert
from millrace.workspace import BROADCAST_BYTES, measure
from tests.support import assert_rows_equal, get_executed_plan, settings


@pytest.fixture
def facts(spark):
    """Skewed fact table: a third of the rows share a hot key, a sixth have a null key, and the rest are unique."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 1).when(row_id % 6 != 1, row_id)
    return spark.range(30_000, numPartitions=12).select(key.alias("key"), row_id)


@pytest.fixture
def lookup(spark):
    """Lookup table with one null key and a narrower join key type than the fact table."""
    return spark.range(20_000).select(
        F.nullifzero("id").cast("int").alias("key"), (-F.col("id")).alias("value")
    )


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_null_safe_join(facts, lookup, how):
    expected = facts.join(
        lookup.toDF("other", "value"), F.col("key").eqNullSafe(F.col("other")), how
    ).drop("other")
    joined = join_lookup(facts, lookup, ["key"], how)
    assert (
        joined.orderBy("id").toArrow().to_pydict()
        == expected.orderBy("id").toArrow().to_pydict()
    )


def test_small_lookup_is_broadcast_without_shuffling_facts(facts, lookup):
    plan = get_executed_plan(join_lookup(facts, lookup, ["key"]))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


@pytest.mark.usefixtures("large_table_plans")
def test_large_lookup_join_spreads_hot_keys_across_partitions(spark, facts, lookup):
    with settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        partition_sizes = (
            join_lookup(facts, lookup, ["key"])
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert max(size for _, size in partition_sizes) < 2000


@pytest.mark.parametrize(
    "limit", [0, 24_000], ids=["no room for a filter", "a crowded filter"]
)
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_sparse_join_matches_null_safe_join(spark, facts, lookup, how, limit):
    expected = facts.join(
        lookup.toDF("other", "value"), F.col("key").eqNullSafe(F.col("other")), how
    ).drop("other")
    with settings(spark, {BROADCAST_BYTES: str(limit)}):
        joined = join_sparse(facts, lookup, ["key"], how)
    assert (
        joined.orderBy("id").toArrow().to_pydict()
        == expected.orderBy("id").toArrow().to_pydict()
    )


def test_sparse_join_does_not_shuffle_unmatched_facts(spark, lookup):
    facts = spark.range(100_000, numPartitions=10).select(
        F.col("id").alias("key"), F.lit("own").alias("_bits")
    )
    with settings(spark, {BROADCAST_BYTES: "200000"}):
        joined = join_sparse(facts, lookup, ["key"])
    assert joined.columns == ["key", "_bits", "value"]
    source_partitions = F.count_distinct(F.floor(F.col("key") / 10_000))
    stats = (
        joined.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(source_partitions, F.count("*"))
        .collect()
    )
    assert (
        78_000
        < sum(
            row_count
            for _, source_partitions, row_count in stats
            if source_partitions == 1
        )
        <= 80_001
    )


def test_many_to_one_join_rejects_duplicate_lookup_keys(spark, facts):
    for keys in ([1, 1, 2], [None, None]):
        with pytest.raises(DuplicateKeyError, match=f"'key': {keys[0]}"):
            join_many_to_one(
                facts,
                spark.createDataFrame([(key,) for key in keys], "key long"),
                ["key"],
            )


@pytest.mark.usefixtures("either_plan")
def test_group_aggregates_are_added_to_every_row(spark):
    table = measure(
        spark.createDataFrame(
            [("a", 1), ("a", 2), (None, 4), (None, 8)], "key string, x long"
        )
    )
    table = with_group_aggregates(
        with_group_aggregates(table, ["key"], part=F.sum("x")), [], whole=F.sum("x")
    )
    assert_rows_equal(
        table.frame,
        [("a", 1, 3, 15), ("a", 2, 3, 15), (None, 4, 12, 15), (None, 8, 12, 15)],
    )


@pytest.mark.usefixtures("either_plan")
def test_upsert_inserts_updates_and_ignores_stale_rows(spark):
    schema = "key string, version int, value string"
    target_df = spark.createDataFrame(
        [("kept", 1, "a"), ("updated", 1, "b"), ("newer", 5, "c")], schema
    )
    changes = [
        ("updated", 3, "d"),
        ("updated", 2, "e"),
        ("newer", 4, "f"),
        ("new", 1, None),
    ]
    changes_df = spark.createDataFrame(changes, schema)
    expected = [
        ("kept", 1, "a"),
        ("updated", 3, "d"),
        ("newer", 5, "c"),
        ("new", 1, None),
    ]
    merged_df = upsert(target_df, changes_df, ["key"], ["version"])
    assert_rows_equal(merged_df, expected)
    assert_rows_equal(upsert(merged_df, changes_df, ["key"], ["version"]), expected)


def test_reconcile_applies_tolerance_to_floats_only(spark):
    cases = {
        "noise": ((10**6, 100.0), (10**6, 100.0009), "same"),
        "drift": ((1, 100.0), (1, 100.002), "differs"),
        "count": ((10**6, 1.0), (10**6 + 1, 1.0), "differs"),
        "one null": ((1, None), (1, 0.0), "differs"),
        None: ((None, None), (None, None), "same"),
        "gone": ((None, None), None, "only_left"),
        "new": (None, (1, 1.0), "only_right"),
    }
    left, right = (
        spark.createDataFrame(
            [(key, *c[side]) for key, c in cases.items() if c[side]],
            "key string, n long, x double",
        )
        for side in (0, 1)
    )
    statuses = dict(reconcile(left, right, ["key"]).select("key", "verdict").collect())
    assert statuses == {key: status for key, (_, _, status) in cases.items()}


@pytest.mark.usefixtures("large_table_plans")
def test_struct_join_key_matches_regardless_of_field_nullability(spark):
    facts = spark.range(4).selectExpr(
        "named_struct('id', id) AS key", "id AS _hot", "id AS _lookup_key"
    )
    lookup = spark.createDataFrame(
        [((1,), "one")], "key struct<id: bigint>, name string"
    )
    assert_rows_equal(
        join_lookup(facts, lookup, ["key"], "inner").drop("key"), [(1, 1, "one")]
    )
