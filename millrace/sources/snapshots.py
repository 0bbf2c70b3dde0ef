"""Versioned Parquet snapshots for outputs that are written repeatedly.

A snapshot is committed only once Spark writes its ``_SUCCESS`` marker, so an interrupted job leaves all previous
snapshots readable and is safe to rerun. Only one job may write to a directory at a time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.errors import InputError
from millrace.sources.files import list_matching_paths
from millrace.sources.parquet_files import write_parquet


def format_snapshot_name(number: int) -> str:
    """Zero-pad a version or batch number so that snapshot names sort in numeric order."""
    return f"{number:010d}"


def make_timestamp_name() -> str:
    """Return a snapshot name based on the current UTC time, with microsecond precision."""
    return datetime.now(UTC).strftime("%Y%m%d_%H%M%S_%f")


@dataclass(frozen=True)
class Snapshots:
    """Stores each snapshot as a complete table in a subdirectory of ``root``. Names must sort chronologically."""

    spark: SparkSession
    root: str

    def names(self) -> list[str]:
        """Return the names of all committed snapshots, oldest first."""
        return sorted(
            marker.split("/")[-2]
            for marker in list_matching_paths(self.spark, f"{self.root}/*/_SUCCESS")
        )

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a snapshot and read it back. Only an existing snapshot with the same name is overwritten."""
        return write_parquet(df, f"{self.root}/{name}")

    def read(
        self, names: Sequence[str] | None = None, name_column: str | None = None
    ) -> DataFrame:
        """Read the named snapshots (default: all), optionally adding each row's snapshot name as ``name_column``."""
        names = self.names() if names is None else names
        if not names:
            raise InputError(f"nothing is stored at {self.root}")
        df = self.spark.read.parquet(*(f"{self.root}/{name}" for name in names))
        if name_column is None:
            return df
        return df.withColumn(
            name_column,
            F.split_part(F.col("_metadata.file_path"), F.lit("/"), F.lit(-2)),
        )

    def latest(self) -> DataFrame:
        """Read the latest snapshot."""
        return self.read(self.names()[-1:])

    def before(self, name: str) -> DataFrame | None:
        """Read the latest snapshot before ``name``, or return None if there is none."""
        earlier_names = [candidate for candidate in self.names() if candidate < name]
        return self.read(earlier_names[-1:]) if earlier_names else None

    def advance(
        self,
        transform: Callable[[DataFrame | None], DataFrame],
        name: str | None = None,
    ) -> DataFrame:
        """Apply ``transform`` to the previous snapshot; write the result as ``name`` or the next number and return it."""
        name = name or self.next_number()
        return self.write(name, transform(self.before(name)))

    def next_number(self) -> str:
        """Return the next sequential snapshot name."""
        names = self.names()
        return format_snapshot_name(int(names[-1]) + 1 if names else 0)
