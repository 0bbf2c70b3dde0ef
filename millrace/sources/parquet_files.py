"""Parquet readers and writers, with round-trip verification of row counts."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.errors import RoundTripError
from millrace.operators.table_rules import require_columns
from millrace.sources.files import (
    has_matching_paths,
    require_existing_path,
    reading,
    require_overwritable_path,
)
from millrace.workspace import make_output_path


class WriteCounts(NamedTuple):
    """The number of rows written and the number read back."""

    saved_count: int
    roundtrip_count: int


def is_parquet(spark: SparkSession, location: str) -> bool:
    """Return whether a location ends in '.parquet' or contains Parquet files, directly or one level down."""
    path = location.rstrip("/")
    return path.endswith(".parquet") or any(
        has_matching_paths(spark, f"{path}/{pattern}.parquet")
        for pattern in ("*", "*/*")
    )


def read_parquet(spark: SparkSession, location: str) -> DataFrame:
    """Read a Parquet file or directory using its stored schema."""
    with reading():
        return spark.read.parquet(require_existing_path(spark, location))


def resolve_stored_schema(
    spark: SparkSession, location: str, declared: str, required: Sequence[str] | None
) -> StructType:
    """Return the declared fields present in the files. Raise if a ``required`` column (default: all) is missing.

    Spark would silently read a missing column as all nulls, causing the job to publish incorrect results.
    """
    declared_schema = StructType.fromDDL(declared)
    stored_df = require_columns(
        read_parquet(spark, location),
        declared_schema.names if required is None else required,
    )
    return StructType(
        [field for field in declared_schema if field.name in stored_df.columns]
    )


def write_parquet(frame: DataFrame, location: str, *divide_by: str) -> DataFrame:
    """Overwrite a directory with Parquet partitioned by the ``divide_by`` columns, and read it back."""
    # Static overwrite mode also removes stale partitions from previous runs.
    writer = (
        frame.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*divide_by)
    )
    writer.parquet(require_overwritable_path(frame.sparkSession, location))
    return frame.sparkSession.read.schema(frame.schema).parquet(location)


def landed(frame: DataFrame) -> DataFrame:
    """The rows as Parquet in the shared folder, so that a job of several passes parses its text files only once."""
    return write_parquet(frame, make_output_path(frame.sparkSession, "landed"))


def write_verified(
    frame: DataFrame, location: str, rows: int | None = None
) -> WriteCounts:
    """Overwrite a directory with Parquet and raise if the read-back row count differs. Pass ``rows`` if known."""
    counts = WriteCounts(
        frame.count() if rows is None else rows, write_parquet(frame, location).count()
    )
    if counts.saved_count != counts.roundtrip_count:
        raise RoundTripError(
            f"wrote {counts.saved_count} rows to {location} but read back {counts.roundtrip_count}"
        )
    return counts
