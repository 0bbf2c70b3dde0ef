"""Accept or reject each delivery (a batch of new order lines) as a whole, and upsert accepted ones into the history."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.coercion import as_number
from millrace.operators.joins import join_lookup
from millrace.operators.ranking import latest_per_key
from millrace.operators.reconcile import reconcile
from millrace.plans.sales.lines import (
    LINE_COLUMNS,
    is_bad_discount,
    is_bad_quantity,
    cast_lines,
)
from millrace.sources.snapshots import Snapshots
from millrace.workspace import measure

_ARRIVAL_ORDER_COLUMNS = ("received_at", "delivery_id")


def validate_deliveries(feed: DataFrame) -> DataFrame:
    """Count each delivery's lines and invalid quantities and discounts, accepting it only if none are invalid."""
    return (
        cast_lines(feed)
        .groupBy("delivery_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_bad_quantity(F.col("quantity"))).alias("bad_quantities"),
            F.count_if(is_bad_discount(F.col("discount"))).alias("bad_discounts"),
        )
        .withColumn("accepted", F.col("bad_quantities") + F.col("bad_discounts") == 0)
    )


def split_deliveries(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into lines from accepted deliveries and lines from rejected deliveries."""
    rejected = measure(
        validate_deliveries(feed).filter(~F.col("accepted")).select("delivery_id")
    )
    return join_lookup(feed, rejected, ["delivery_id"], "anti"), join_lookup(
        feed, rejected, ["delivery_id"], "semi"
    )


def with_rejection_reason(lines: DataFrame) -> DataFrame:
    """Add a ``fault`` column listing the fields that failed validation, or null if the line itself is valid."""
    reasons = (
        F.when(is_bad_quantity(as_number(lines, "quantity")), "quantity"),
        F.when(is_bad_discount(as_number(lines, "discount")), "discount"),
    )
    return lines.withColumn("fault", F.nullif(F.concat_ws(",", *reasons), F.lit("")))


def merge_orders(current: DataFrame, accepted: DataFrame) -> DataFrame:
    """Upsert accepted lines into the history, or into an earlier result of this function.

    Each order keeps only its lines from the delivery containing its latest line. Lines with a null order ID are never
    superseded. The merge is order-independent and idempotent: a replayed delivery replaces its earlier copy.
    """
    lines = current.withColumn("is_new", F.lit(False)).unionByName(
        accepted.select(
            *LINE_COLUMNS, *_ARRIVAL_ORDER_COLUMNS, F.lit(True).alias("is_new")
        ),
        allowMissingColumns=True,
    )
    # Lines with a null order ID are keyed by delivery, so only a replay of that delivery can replace them.
    merge_keys = ["order_id", "anonymous_in"]
    lines = lines.withColumn(
        "anonymous_in", F.when(F.col("order_id").isNull(), F.col("delivery_id"))
    )
    # Only orders with multiple versions need conflict resolution. There are usually few enough to broadcast, which
    # avoids shuffling the lines. A leading hash keeps the aggregate's sort fast on IDs with a common prefix.
    version = F.struct("delivery_id", "is_new")
    latest = F.max(F.struct("received_at", version.alias("version")))
    conflicts = (
        lines.groupBy(F.xxhash64("order_id"), *merge_keys)
        .agg(
            latest["version"].alias("winner"),
            (F.min(version) != F.max(version)).alias("is_contested"),
        )
        .filter("is_contested")
        .select(
            *merge_keys,
            F.col("winner.delivery_id").alias("won_by"),
            F.col("winner.is_new").alias("won_anew"),
        )
    )
    is_latest = F.col("won_by").isNull() | (version == F.struct("won_by", "won_anew"))
    return (
        join_lookup(lines, conflicts, merge_keys)
        .filter(is_latest)
        .select(*LINE_COLUMNS, *_ARRIVAL_ORDER_COLUMNS)
    )


@dataclass(frozen=True)
class OrderStore:
    """Versioned snapshots of merged order lines and a quarantine for rejected deliveries, stored under ``location``."""

    spark: SparkSession
    location: str

    def merge(self, history: DataFrame, deliveries: DataFrame) -> DataFrame:
        """Merge complete deliveries into the latest snapshot (``history`` if none exists) and return the new one."""
        accepted, rejected = split_deliveries(deliveries)
        # Write the quarantine first so that a snapshot never exists without a record of its rejected lines.
        self._refusals.write(
            self._versions.next_number(), with_rejection_reason(rejected)
        )
        merged = self._versions.advance(
            lambda current: merge_orders(
                history if current is None else current, accepted
            )
        )
        return merged.drop("received_at")

    def quarantine(self) -> DataFrame:
        """Return all lines from rejected deliveries with their ``fault``, deduplicated by ``line_id``."""
        return self._refusals.read().dropDuplicates(["line_id"])

    @property
    def _versions(self) -> Snapshots:
        return Snapshots(self.spark, f"{self.location}/lines")

    @property
    def _refusals(self) -> Snapshots:
        return Snapshots(self.spark, f"{self.location}/quarantine")


def find_order_mismatches(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the orders whose line count or raw gross value differs between the history and their latest delivery."""

    def compute_totals(
        lines: DataFrame, keys: list[str], *extra_aggs: Column
    ) -> DataFrame:
        gross = as_number(lines, "quantity") * as_number(lines, "unit_price")
        lines_with_id = lines.filter(F.col("order_id").isNotNull())
        return lines_with_id.groupBy(*keys).agg(
            F.count("*").alias("lines"), F.sum(gross).alias("gross"), *extra_aggs
        )

    history_totals = compute_totals(history, ["order_id"])
    feed_totals = compute_totals(
        feed, ["order_id", "delivery_id"], F.max("received_at").alias("received_at")
    )
    latest_totals = latest_per_key(
        feed_totals, ["order_id"], _ARRIVAL_ORDER_COLUMNS
    ).drop(*_ARRIVAL_ORDER_COLUMNS)
    reconciled = reconcile(
        history_totals,
        latest_totals,
        ["order_id"],
        ("history", "feed"),
        match_null_keys=False,
    )
    return reconciled.filter(F.col("verdict") != "same")
