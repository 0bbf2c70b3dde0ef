"""Checkpointing utilities and size checks for choosing between small-table and distributed plans.

Intermediate results are stored in the shared ``spark.checkpoint.dir`` directory, so they survive executor loss.
"""

import math
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from millrace.errors import MillraceError
from millrace.functions.names import column

# Session config keys for the maximum table size, in bytes, to broadcast or to sort in a single task.
BROADCAST_BYTES = "spark.millrace.broadcastBytes"
SINGLE_TASK_BYTES = "spark.millrace.oneTaskBytes"
_DEFAULT_LIMITS = {BROADCAST_BYTES: 64 << 20, SINGLE_TASK_BYTES: 16 << 20}

_SIZE_METRIC = "millrace_size"
_FIELD_BYTES = 8
_MAX_CONCURRENT_ACTIONS = 4
_ROWS_PER_TASK = 250_000


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting it as the checkpoint directory if none is set.

    Only local mode may leave the checkpoint directory unconfigured; it falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise MillraceError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="millrace-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory for a job with no explicit output path."""
    return f"{ensure_shared_dir(spark)}/millrace-{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory and return the checkpointed DataFrame."""
    ensure_shared_dir(df.sparkSession)
    return df.checkpoint()


def get_size_limit(spark: SparkSession, config_key: str) -> int:
    """Return the session's limit in bytes for ``BROADCAST_BYTES`` or ``SINGLE_TASK_BYTES``."""
    return int(spark.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))


@dataclass(frozen=True)
class Measured:
    """A checkpointed DataFrame with upper bounds on its row count and byte size, collected during the write."""

    frame: DataFrame
    rows: int
    size_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        return self.size_bytes <= get_size_limit(
            self.frame.sparkSession, BROADCAST_BYTES
        )

    @property
    def fits_one_task(self) -> bool:
        return self.size_bytes <= get_size_limit(
            self.frame.sparkSession, SINGLE_TASK_BYTES
        )

    def derive(self, df: DataFrame) -> "Measured":
        """Reuse the size bounds for a DataFrame derived by filtering, renaming or adding a few numeric columns."""
        return replace(self, frame=df)


def measure(table: DataFrame | Measured) -> Measured:
    """Checkpoint a table and count its rows and bytes in the same pass."""
    if isinstance(table, Measured):
        return table
    variable_sizes = [
        size
        for field in table.schema
        for size in _variable_width_bytes(column(field.name), field.dataType)
    ]
    row_bytes = sum(
        variable_sizes, F.lit(_FIELD_BYTES * (len(table.columns) + 1)).cast("bigint")
    )
    observed_df = table.observe(_SIZE_METRIC, F.count("*"), F.sum(row_bytes))
    checkpointed_df = checkpoint(observed_df)
    # Read the metrics from the completed query rather than an ``Observation``: in Spark 4.1, using one makes the
    # session unserializable, along with every MLlib model that holds a training summary.
    metrics = observed_df._jdf.queryExecution().observedMetrics().apply(_SIZE_METRIC)
    return Measured(checkpointed_df, metrics.get(0), metrics.get(1) or 0)


def _variable_width_bytes(col: Column, data_type: DataType) -> list[Column]:
    """Return expressions whose sum estimates the bytes a value needs beyond its fixed-width slot."""
    if isinstance(data_type, StringType | BinaryType):
        return [F.zeroifnull(F.octet_length(col))]
    if isinstance(data_type, StructType):
        nested_sizes = [
            size
            for field in data_type
            for size in _variable_width_bytes(col.getField(field.name), field.dataType)
        ]
        return [F.lit(_FIELD_BYTES * (len(data_type) + 1)), *nested_sizes]
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, IntegralType | DoubleType
    ):
        return [
            (F.zeroifnull(F.array_size(col)).cast("bigint") + 2) * (_FIELD_BYTES + 1)
        ]
    if isinstance(data_type, ArrayType | MapType | VariantType):
        return [
            F.zeroifnull(F.octet_length(F.to_json(col))).cast("bigint") * _FIELD_BYTES
        ]
    return []


def repartition_small_input(df: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are not shuffled.

    An input is small if it has fewer files than cores and at most one partition per core, since each file may be a
    single unsplittable row group. Streams keep their scan partitioning because a micro-batch can be any size. If ``df``
    is more than a projection, pass its source DataFrame as ``scan``.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    scan = df if scan is None else scan
    is_small = (
        not scan.isStreaming
        and scan.rdd.getNumPartitions() <= parallelism
        and len(scan.inputFiles()) < parallelism
    )
    return df.repartition(parallelism) if is_small else df


def fan_out(df: DataFrame, output_rows: int) -> DataFrame:
    """Repartition ``df`` before an explode, sizing the partition count for the expected ``output_rows``.

    Spark sizes tasks by their input and would otherwise process a small table in a single task.
    """
    return (
        df.repartition(math.ceil(output_rows / _ROWS_PER_TASK))
        if output_rows > _ROWS_PER_TASK
        else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
