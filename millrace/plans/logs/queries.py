"""Queries over the ``web_logs`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.logs import traffic
from millrace.plans.logs.archive import archive_logs
from millrace.sources.tables import read_table
from millrace.workspace import make_output_path


def access_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total requests, the server error rate, status and hourly counts, and the top five paths and IPs."""
    return traffic.traffic_report(read_table(spark, data_dir, "web_logs"))


def log_frequency_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete request counts by status, path, IP and hour of day."""
    return traffic.frequency_tables(read_table(spark, data_dir, "web_logs"))


def log_path_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request count, distinct IP count and server error rate per endpoint."""
    return traffic.endpoint_error_rates(read_table(spark, data_dir, "web_logs"))


def approx_frequent_log_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paths and IPs with at least 0.5% of requests, with counts accurate to within 0.1% of all requests."""
    return traffic.find_heavy_hitters(read_table(spark, data_dir, "web_logs"))


def log_archive_verified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the logs by day and return the daily source and archive row counts."""
    return archive_logs(
        read_table(spark, data_dir, "web_logs"), make_output_path(spark, "log-archive")
    )
