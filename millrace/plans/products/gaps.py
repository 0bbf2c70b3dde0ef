"""Report items that have transactions but no catalog entry, and the product load stage at which each was dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.collection.fetching import Fetcher, FetchPolicy
from millrace.collection.recorded import replay_recorded
from millrace.operators.validation import format_errors
from millrace.plans.events.summaries import filter_transactions
from millrace.plans.products.loading import (
    LOAD_POLICY,
    fetch_and_validate,
    write_by_status,
)
from millrace.sources.documents import write_json_lines
from millrace.sources.parquet_files import write_parquet
from millrace.workspace import run_concurrently


def catalog_gaps(events: DataFrame, validated: DataFrame) -> DataFrame:
    """Return one row per purchased or refunded item with no valid product, with its latest request's failure details.

    Both sides are aggregated to one row per item before the join, so hot keys do not skew it.
    """
    event_counts = (
        filter_transactions(events)
        .dropna(subset=["item_id"])
        .groupBy("item_id")
        .agg(F.count("*").alias("event_rows"))
    )
    is_failed = F.col("status") == "failed"
    failure_details = F.struct(
        "request_id",
        F.when(is_failed, "fetch").otherwise("validation").alias("stage"),
        F.when(is_failed, F.col("fetch_error"))
        .otherwise(format_errors(F.col("errors")))
        .alias("reason"),
    )
    requested_items = validated.groupBy("item_id").agg(
        F.bool_or(F.col("status") == "valid").alias("listed"),
        F.max_by(failure_details, F.struct("requested_at", "request_id")).alias(
            "latest"
        ),
    )
    gaps = event_counts.join(requested_items, "item_id", "left").filter(
        ~F.col("listed").eqNullSafe(True)
    )
    return gaps.select("item_id", "event_rows", "latest.*").fillna(
        {"stage": "unrequested"}
    )


def run_gap_report(
    events: DataFrame,
    requests: DataFrame,
    output_dir: str,
    fetcher: Fetcher = replay_recorded,
    policy: FetchPolicy = LOAD_POLICY,
) -> DataFrame:
    """Fetch once, write ``fetched``, ``dead_letters`` and ``gaps`` under ``output_dir``, and return the gaps."""
    validated = write_by_status(
        fetch_and_validate(requests, fetcher, policy), f"{output_dir}/fetched"
    )
    failed = validated.filter(F.col("status") == "failed").withColumnRenamed(
        "fetch_error", "error"
    )
    _, gaps = run_concurrently(
        events.sparkSession,
        lambda: write_json_lines(
            failed.select("request_id", "item_id", "error"),
            f"{output_dir}/dead_letters",
        ),
        lambda: write_parquet(catalog_gaps(events, validated), f"{output_dir}/gaps"),
    )
    return gaps
