"""Publish sales report snapshots once, on a recurring interval, or as a monthly backfill."""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.errors import RefusedError
from millrace.functions.temporal import month_start
from millrace.operators.joins import join_lookup
from millrace.operators.reshape import dataframe_from_rows
from millrace.plans.churn.statistics import charge_box_summary
from millrace.plans.churn.subscribers import cast_subscribers as typed_subscribers
from millrace.plans.sales.deliveries import merge_orders, split_deliveries
from millrace.plans.sales.lines import REQUIRED_COLUMNS, count_by_pricing_columns
from millrace.plans.sales.report import (
    METRICS_SCHEMA,
    TOP_CATEGORIES,
    count_orders,
    build_rejection_metrics,
    compute_report_metrics,
    compute_metrics_from_counts,
)
from millrace.retries import run_with_retries
from millrace.sources.snapshots import Snapshots, make_timestamp_name
from millrace.workspace import checkpoint, run_concurrently, measure


@dataclass(frozen=True)
class PublishedReport:
    """The persisted output of a single report run."""

    run: str
    figures: DataFrame
    churn_charges: DataFrame


def publish_report(
    lines: DataFrame,
    subscribers: DataFrame,
    output_dir: str,
    categories: int = TOP_CATEGORIES,
) -> PublishedReport:
    """Write new snapshots, named by UTC run time, to ``output_dir/figures`` and ``output_dir/churn_charges``.

    Earlier runs are retained. Raises ``RefusedError`` without publishing if the order lines fail validation.
    """
    spark = lines.sparkSession
    run_id = make_timestamp_name()
    metrics_df, charges_df = run_concurrently(
        spark,
        lambda: compute_report_metrics(lines, categories),
        lambda: charge_box_summary(typed_subscribers(subscribers)),
    )
    # Write the metrics last so that their presence marks the run as complete.
    stored_charges_df = Snapshots(spark, f"{output_dir}/churn_charges").write(
        run_id, charges_df
    )
    return PublishedReport(
        run_id,
        Snapshots(spark, f"{output_dir}/figures").write(run_id, metrics_df),
        stored_charges_df,
    )


def run_report_loop(
    read_inputs: Callable[[], tuple[DataFrame, DataFrame]],
    output_dir: str,
    every_seconds: float | None = None,
    categories: int = TOP_CATEGORIES,
) -> Iterator[PublishedReport | RefusedError]:
    """Publish once, or indefinitely with ``every_seconds`` between runs, yielding each report or ``RefusedError``.

    Each run gets up to three attempts with exponential backoff. Every attempt re-reads the order lines and subscribers.
    """
    while True:
        try:
            yield run_with_retries(
                lambda: publish_report(*read_inputs(), output_dir, categories)
            )
        except RefusedError as error:
            yield error
        if every_seconds is None:
            return
        time.sleep(every_seconds)


@dataclass(frozen=True)
class ReportHistory:
    """Month-end report snapshots stored under ``location``, one for each month with deliveries."""

    history: DataFrame
    feed: DataFrame
    location: str

    def backfill(self) -> DataFrame:
        """Backfill missing monthly snapshots and return the metrics for all months."""
        months = [
            row[0]
            for row in self.feed.select(month_start(F.col("received_at")))
            .distinct()
            .collect()
        ]
        if not months:
            return dataframe_from_rows(
                self._spark, f"run_month date, {METRICS_SCHEMA}", []
            )
        existing_months = set(self._snapshots.names())
        if missing_months := sorted(
            month for month in months if str(month) not in existing_months
        ):
            self.run(missing_months)
        metrics_df = self._snapshots.read(name_column="run_month")
        return metrics_df.select(
            F.col("run_month").cast("date"), "kind", "item", "place", "figure"
        )

    def run(self, months: Sequence[date]) -> None:
        """Overwrite the snapshot for each given month start date, using the data received by the end of that month.

        Historical orders that never appear in the feed are the same in every month. They are pre-aggregated once, so
        each additional month processes the feed without rescanning the history.
        """
        history_ids_df, feed_ids_df = (
            df.select("order_id").dropna().distinct()
            for df in (self.history, self.feed)
        )
        resent_ids = measure(history_ids_df.join(feed_ids_df, "order_id", "semi"))
        unchanged_counts_df, resent_history_df, history_order_count = run_concurrently(
            self._spark,
            lambda: checkpoint(
                count_by_pricing_columns(
                    join_lookup(self.history, resent_ids, ["order_id"], "anti")
                )
            ),
            lambda: checkpoint(
                join_lookup(self.history, resent_ids, ["order_id"], "semi")
            ),
            history_ids_df.count,
        )

        def write_monthly_snapshot(month: date) -> None:
            next_month = F.add_months(F.lit(month), 1).cast("timestamp_ntz")
            accepted_df, _ = split_deliveries(
                self.feed.filter(F.col("received_at") < next_month)
            )
            merged_df = checkpoint(
                merge_orders(resent_history_df, accepted_df).select(*REQUIRED_COLUMNS)
            )
            counts_df = unchanged_counts_df.unionByName(
                merged_df.drop("order_id").withColumn("rows", F.lit(1))
            )
            try:
                metrics_df = compute_metrics_from_counts(
                    counts_df,
                    lambda: history_order_count
                    - resent_ids.rows
                    + count_orders(merged_df),
                )
            except RefusedError as error:
                metrics_df = build_rejection_metrics(self._spark, error)
            self._snapshots.write(str(month), metrics_df)

        run_concurrently(
            self._spark, *(partial(write_monthly_snapshot, month) for month in months)
        )

    @property
    def _spark(self) -> SparkSession:
        return self.history.sparkSession

    @property
    def _snapshots(self) -> Snapshots:
        return Snapshots(self._spark, self.location)
