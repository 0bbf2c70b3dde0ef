"""Archive raw logs as Parquet partitioned by day, and reconcile row counts against the source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.errors import RoundTripError
from millrace.functions.temporal import parse_day
from millrace.sources.parquet_files import write_parquet
from millrace.workspace import checkpoint

UNKNOWN_DAY = "unknown"


def archive_logs(logs: DataFrame, location: str) -> DataFrame:
    """Overwrite the archive at ``location`` and return the verified daily row counts."""
    dated_logs = logs.fillna("").withColumn("log_day", _log_day(_date_part()))
    # Rebalance to avoid small files and to split skewed days across multiple tasks.
    return verify_archive(
        logs,
        write_parquet(dated_logs.hint("rebalance", "log_day"), location, "log_day"),
    )


def verify_archive(logs: DataFrame, archive: DataFrame) -> DataFrame:
    """Return daily source and archive row counts, raising ``RoundTripError`` on any mismatch."""
    raw_date_counts = logs.groupBy(_date_part().alias("date_part")).count()
    source_counts = raw_date_counts.groupBy(
        _log_day(F.col("date_part")).alias("log_day")
    ).agg(F.sum("count").alias("saved_count"))
    archive_counts = archive.groupBy("log_day").agg(
        F.count("*").alias("roundtrip_count"),
        F.sum(F.length("path")).alias("path_chars"),
    )
    daily_counts = checkpoint(
        source_counts.join(archive_counts, "log_day", "full").fillna(0)
    )
    if mismatch := daily_counts.filter(
        F.col("saved_count") != F.col("roundtrip_count")
    ).first():
        raise RoundTripError(
            f"day {mismatch.log_day} has {mismatch.saved_count} rows but {mismatch.roundtrip_count} in the archive"
        )
    return daily_counts


def _date_part() -> Column:
    return F.substring("logged_at", 1, len("yyyy-MM-dd"))


def _log_day(date_part: Column) -> Column:
    return F.when(parse_day(date_part).isNotNull(), date_part).otherwise(UNKNOWN_DAY)
