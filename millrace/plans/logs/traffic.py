"""Request count aggregations. Rows are not deduplicated, nulls become empty strings, and values are not trimmed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numeric import percent, total
from millrace.functions.text import null_to_empty
from millrace.operators.estimates import frequent_items
from millrace.operators.ranking import top_n_per_group
from millrace.operators.reshape import unpivot_columns
from millrace.operators.table_rules import require_columns
from millrace.sources.csv_files import read_csv_text
from millrace.workspace import checkpoint

REQUIRED_COLUMNS = ("ip", "logged_at", "path", "status")
DEFAULT_TOP_N = 5

# Dimensions whose cardinality grows with traffic volume.
HIGH_CARDINALITY_DIMENSIONS = ("path", "ip")
DIMENSIONS = ("status", "hour", *HIGH_CARDINALITY_DIMENSIONS)


def read_log_files(spark: SparkSession, location: str) -> DataFrame:
    """Read CSV logs with a header row as strings. The time column may be named ``logged_at`` or ``timestamp``."""
    logs = read_csv_text(spark, location)
    if "logged_at" not in logs.columns:
        logs = logs.withColumnRenamed("timestamp", "logged_at")
    return require_columns(logs, REQUIRED_COLUMNS).fillna("")


def is_server_error(status: Column) -> Column:
    """Return whether the raw status string starts with '5'."""
    return status.startswith("5")


def unpivot_requests(logs: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Unpivot each request into (``dimension``, ``item``) rows. The hour is a substring of the raw timestamp."""
    fields = {
        name: F.substring("logged_at", 12, 2) if name == "hour" else F.col(name)
        for name in dimensions
    }
    return unpivot_columns(
        logs,
        {name: null_to_empty(field) for name, field in fields.items()},
        "dimension",
        "item",
    )


def count_requests(
    logs: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Compute exact request counts per dimension and item in a single scan. Supports streaming input."""
    return (
        unpivot_requests(logs, dimensions)
        .groupBy("dimension", "item")
        .agg(F.count("*").alias("requests"))
    )


def frequency_tables(logs: DataFrame) -> DataFrame:
    """Return ``count_requests`` for all dimensions plus the total, which needs only metadata for Parquet input."""
    return count_requests(logs).union(
        logs.agg(F.lit("total"), F.lit("all"), F.count("*"))
    )


def order_by_requests_desc() -> list[Column]:
    """Return the top-N sort order: requests descending, with ties broken by item ascending."""
    return [F.desc("requests"), F.asc("item")]


def traffic_report(logs: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Report request counts and percentages for the total, server errors, statuses, hours, and top paths and IPs."""
    dimension = F.col("dimension")
    requests = F.col("requests")
    is_high_cardinality = dimension.isin(*HIGH_CARDINALITY_DIMENSIONS)
    # Each status and hour is its own group and always passes the top-N filter, so one pass covers all dimensions.
    group_keys = [dimension, F.when(~is_high_cardinality, F.col("item"))]
    top_counts = checkpoint(
        top_n_per_group(
            count_requests(logs), group_keys, order_by_requests_desc(), top_n
        )
    )
    counts = top_counts.select(
        F.when(is_high_cardinality, F.concat(F.lit("top_"), dimension))
        .otherwise(dimension)
        .alias("kind"),
        "item",
        F.when(is_high_cardinality, F.col("place")).alias("place"),
        requests,
    )
    # Every request has exactly one status, so sum the status counts to avoid rescanning the logs.
    totals = counts.filter(F.col("kind") == "status").agg(
        total(requests).alias("total"),
        total(F.when(is_server_error(F.col("item")), requests)).alias("server_errors"),
    )
    overall_counts = totals.unpivot([], None, "kind", "requests").withColumn(
        "item", F.lit("all")
    )
    share_pct = percent(requests, totals.select("total").scalar())
    return counts.unionByName(overall_counts, allowMissingColumns=True).withColumn(
        "share_pct", share_pct
    )


def endpoint_error_rates(logs: DataFrame) -> DataFrame:
    """Aggregate requests, distinct IPs and server errors per endpoint (the path without its query string).

    Pre-aggregating by endpoint and IP reduces skew from hot endpoints.
    """
    endpoint = F.substring_index(null_to_empty(F.col("path")), "?", 1)
    client_counts = logs.groupBy(
        endpoint.alias("endpoint"), null_to_empty(F.col("ip"))
    ).agg(
        F.count("*").alias("requests"),
        F.count_if(is_server_error(F.col("status"))).alias("server_errors"),
    )
    return client_counts.groupBy("endpoint").agg(
        F.sum("requests").alias("requests"),
        F.count("*").alias("distinct_ips"),
        F.sum("server_errors").alias("server_errors"),
        percent(F.sum("server_errors"), F.sum("requests")).alias("error_pct"),
    )


def find_heavy_hitters(
    logs: DataFrame, min_support: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find paths and IPs with at least a ``min_support`` fraction of requests, without shuffling the long tail."""
    heavy_hitters = frequent_items(
        unpivot_requests(logs, HIGH_CARDINALITY_DIMENSIONS),
        ["dimension"],
        "item",
        min_support,
        max_error,
    )
    return heavy_hitters.withColumnsRenamed(
        {"estimate": "request_estimate", "rows": "total_requests"}
    )
