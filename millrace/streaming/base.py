"""Shared utilities for streaming jobs: reading file streams and starting checkpointed queries."""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.sources.csv_files import reader_options
from millrace.sources.files import require_existing_path, has_data_files
from millrace.sources.parquet_files import resolve_stored_schema
from millrace.sources.snapshots import Snapshots, format_snapshot_name

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Upload only each batch's changes, and skip the extra lookup per key needed to count state rows.
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def read_file_stream(
    spark: SparkSession,
    location: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    required: Sequence[str] | None = None,
) -> DataFrame:
    """Read a directory of incoming files, or a single file, as a stream with the given schema.

    Raises if Parquet data present at startup is missing a ``required`` column (default: all declared columns).
    """
    reader = spark.readStream.format(file_format).schema(schema)
    if file_format == "parquet" and has_data_files(spark, location):
        resolve_stored_schema(spark, location, schema, required)
    if file_format == "csv":
        reader = reader.options(**reader_options(spark))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a non-glob path to be a directory. Convert it to a glob so single files also work.
    return reader.load(
        re.sub(r"(\w)$", r"[\1]", require_existing_path(spark, location))
    )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless the session already sets a provider.

    Spark's default state store keeps all state on the executor heap, which an unbounded key set would exhaust.
    """
    unset_keys = [key for key in _ROCKSDB_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class StreamingJob:
    """Base class for streaming jobs that store their checkpoint and results under ``output``.

    If ``every`` is set, e.g. to '1 minute', the job polls for new files at that trigger interval. Otherwise it
    processes all available files and stops, so it can also be run by a scheduler.
    """

    spark: SparkSession
    output: str
    every: str | None = None

    def _snapshots(self, name: str) -> Snapshots:
        return Snapshots(self.spark, f"{self.output}/{name}")

    def _for_each_batch(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, str], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and a snapshot name that is stable across replays."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(batch_df, format_snapshot_name(batch_id))

        return self._start(
            stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
        )

    def _append(
        self, stream_df: DataFrame, table_name: str, *partition_cols: str
    ) -> StreamingQuery:
        """Append to a Parquet table. The file sink logs committed batches, so readers see each row exactly once."""
        writer = stream_df.writeStream.format("parquet").option(
            "path", f"{self.output}/{table_name}"
        )
        return self._start(writer.partitionBy(*partition_cols))

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        writer_with_trigger = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        return writer_with_trigger.option(
            "checkpointLocation", f"{self.output}/checkpoint"
        ).start()
