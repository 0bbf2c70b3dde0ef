import threading
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from millrace.errors import MillraceError
from millrace.workspace import (
    BROADCAST_BYTES,
    run_concurrently,
    fan_out,
    measure,
    make_output_path,
    ensure_shared_dir,
    repartition_small_input,
)
from tests.support import get_executed_plan, settings


def make_session_without_checkpoints(master, configured_dir=None):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": configured_dir}
    )


def test_uses_configured_shared_dir():
    session = make_session_without_checkpoints("yarn", "hdfs:///shared/")
    assert make_output_path(session, "job").startswith("hdfs:///shared/millrace-job-")
    assert session.sparkContext.folder == "hdfs:///shared/"


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(MillraceError, match="spark.checkpoint.dir"):
        ensure_shared_dir(make_session_without_checkpoints("yarn"))


def test_local_mode_creates_and_reuses_temp_dir():
    session = make_session_without_checkpoints("local[2]")
    assert Path(ensure_shared_dir(session)).is_dir()
    assert ensure_shared_dir(session) == session.sparkContext.folder


def test_measure_counts_rows_and_bytes_of_large_values(spark):
    narrow = measure(spark.range(10))
    wide = measure(
        spark.range(10).select(
            F.repeat(F.lit("가"), 1000).alias("a.b"), F.array("id").alias("ids")
        )
    )
    assert narrow.rows == wide.rows == 10
    assert wide.size_bytes > 30_000
    with settings(spark, {BROADCAST_BYTES: "1000"}):
        assert narrow.fits_broadcast and not wide.fits_broadcast


def test_measured_table_survives_loss_of_shuffle_output_and_cache(spark):
    now = F.reflect(F.lit("java.lang.System"), F.lit("nanoTime"))
    table = measure(spark.range(5).select(now.alias("now")).repartition(2))
    rows_before = table.frame.select("now").collect()

    jsc = spark.sparkContext._jsc
    jsc.sc().env().mapOutputTracker().removeOutputsOnHost(
        jsc.sc().env().blockManager().blockManagerId().host()
    )
    for cached_rdd in jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert table.frame.select("now").collect() == rows_before


def test_repartitions_only_inputs_with_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        repartition_small_input(
            spark.range(100, numPartitions=1)
        ).rdd.getNumPartitions()
        == cores
    )
    assert "Exchange" not in get_executed_plan(
        repartition_small_input(spark.range(100, numPartitions=cores + 1))
    )


def test_fan_out_repartitions_only_when_expected_output_is_large(spark):
    labels_df = spark.range(3000, numPartitions=1).distinct()
    partition_sizes = (
        fan_out(labels_df, 3000 * 3000)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_sizes) < 100
    assert fan_out(labels_df, 3000) is labels_df


def test_concurrent_actions_overlap_preserve_order_and_propagate_errors(spark):
    barrier = threading.Barrier(2, timeout=30)
    assert run_concurrently(
        spark, lambda: [barrier.wait(), "a"][1], lambda: [barrier.wait(), "b"][1]
    ) == ["a", "b"]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
