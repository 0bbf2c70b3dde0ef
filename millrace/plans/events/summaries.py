"""Aggregations of purchase and refund events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numeric import finite
from millrace.operators.order_statistics import column_quantiles
from millrace.operators.outliers import IQR_FACTOR, OUTER_QUARTILES
from millrace.operators.ranking import top_n
from millrace.operators.sql import run_sql
from millrace.sources.csv_files import read_csv_typed
from millrace.sources.tables import SCHEMAS

TRANSACTION_EVENT_TYPES = ("purchase", "refund")

_AMOUNTS_SQL = "SELECT amount FROM shop_events WHERE event_type = :event_type"
_MONTHLY_SQL = """
    SELECT trunc(CAST(event_time AS DATE), 'month') AS month_start,
           count(*) AS event_count,
           sum(amount) AS total_amount,
           avg(amount) AS mean_amount
    FROM shop_events
    WHERE event_type = :event_type AND amount BETWEEN :q1 - :k * (:q3 - :q1) AND :q3 + :k * (:q3 - :q1)
    GROUP BY month_start
"""


def read_event_files(spark: SparkSession, location: str) -> DataFrame:
    """Read event CSV files with a header row, using the ``shop_events`` schema."""
    return read_csv_typed(
        spark,
        location,
        SCHEMAS["shop_events"],
        required=["event_id", "event_type", "amount"],
    )


def filter_transactions(events: DataFrame) -> DataFrame:
    """Filter to purchases and refunds by exact match, replacing non-finite amounts with null."""
    return events.filter(F.col("event_type").isin(*TRANSACTION_EVENT_TYPES)).withColumn(
        "amount", finite(F.col("amount"))
    )


def summarize(events: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the count of non-null transaction IDs and the mean amount per group. Supports streaming input."""
    grouped = filter_transactions(events).groupBy(*keys)
    return grouped.agg(
        F.count("event_id").alias("event_count"), F.avg("amount").alias("mean_amount")
    )


def summarize_by_type(events: DataFrame) -> DataFrame:
    """Summarize transactions by event type, ordered by descending event count."""
    return top_n(
        summarize(events, "event_type"),
        [F.desc("event_count"), "event_type"],
        len(TRANSACTION_EVENT_TYPES),
    )


def summarize_by_category(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Summarize transactions by event type and ``category``, which is null for items missing from ``catalog``.

    Events are pre-aggregated per item to avoid join skew: even a hot key contributes at most two rows.
    """
    item_totals = (
        filter_transactions(events)
        .groupBy("item_id", "event_type")
        .agg(
            F.count("event_id").alias("events"),
            F.sum("amount").alias("paid"),
            F.count("amount").alias("amounts"),
        )
    )
    return (
        item_totals.join(catalog.select("item_id", "category"), "item_id", "left")
        .groupBy("event_type", "category")
        .agg(
            F.sum("events").alias("event_count"),
            F.try_divide(F.sum("paid"), F.sum("amounts")).alias("mean_amount"),
        )
    )


def monthly_summary_in_sql(
    events: DataFrame, event_type: str, iqr_factor: float = IQR_FACTOR
) -> DataFrame:
    """Summarize one event type by month using parameterized SQL, excluding outliers.

    The quartiles are also passed as parameters because SQL's ``percentile`` would collect all amounts in one task.
    """
    spark = events.sparkSession
    tables = {"shop_events": events}
    amounts = run_sql(spark, _AMOUNTS_SQL, tables, {"event_type": event_type})
    q1, q3 = column_quantiles(amounts, ["amount"], OUTER_QUARTILES)["amount"]
    return run_sql(
        spark,
        _MONTHLY_SQL,
        tables,
        {"event_type": event_type, "q1": q1, "q3": q3, "k": iqr_factor},
    )
