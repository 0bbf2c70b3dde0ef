"""Streaming jobs that clean and report on order lines."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.errors import RefusedError
from millrace.functions.numeric import total
from millrace.operators.joins import join_lookup
from millrace.operators.reshape import dataframe_from_rows
from millrace.plans.sales.lines import PRICING_COLUMNS, count_by_pricing_columns
from millrace.plans.sales.report import (
    count_orders,
    build_rejection_metrics,
    compute_metrics_from_counts,
)
from millrace.plans.sales.rules import CleaningRules
from millrace.sources.files import is_write_complete
from millrace.sources.parquet_files import read_parquet
from millrace.streaming.base import StreamingJob
from millrace.workspace import run_concurrently

_log = logging.getLogger(__name__)


class FeedCleaning(StreamingJob):
    """Cleans incoming order lines with fixed rules and appends each line to a table exactly once."""

    def start(self, feed: DataFrame, history: DataFrame) -> StreamingQuery:
        """Start the query, fitting and saving rules from ``history`` on the first run and loading them on restarts."""
        rules_path = f"{self.output}/rules"
        if is_write_complete(self.spark, rules_path):
            rules = CleaningRules.load(self.spark, rules_path)
        else:
            rules = CleaningRules.learn(history)
            rules.save(rules_path)
        return self._append(rules.apply(feed), "cleaned")

    def cleaned(self) -> DataFrame:
        """Return all order lines cleaned so far."""
        return read_parquet(self.spark, f"{self.output}/cleaned")

    def current(self) -> DataFrame:
        """Return the line count, imputed price count, flagged line count and total sales for each delivery."""
        per_delivery = self.cleaned().groupBy("delivery_id")
        return per_delivery.agg(
            F.count("*").alias("line_count"),
            F.count_if("price_filled").alias("filled_prices"),
            F.sum("flag").alias("flagged_lines"),
            total("net_sales").alias("total_sales"),
        )


class ReportRefresh(StreamingJob):
    """Recomputes the cumulative sales report after each micro-batch, retaining all order lines and reports.

    New lines shift the medians and outlier bounds, which changes the cleaned amounts of earlier lines. The job therefore
    re-cleans running counts of all lines. It reads only the order IDs of earlier lines, to identify new orders.
    """

    def start(self, lines: DataFrame) -> StreamingQuery:
        return self._for_each_batch(lines, self._refresh)

    def current(self) -> DataFrame:
        """Return the metrics from the latest refresh, or its invalid row count if it was rejected."""
        stores = self._snapshots("reports"), self._snapshots("refusals")
        return max(stores, key=lambda store: store.names()[-1:]).latest()

    def _refresh(self, batch_df: DataFrame, batch_id: str) -> None:
        lines = self._snapshots("received").write(batch_id, batch_df)
        line_counts, order_count = run_concurrently(
            self.spark,
            lambda: self._advance_tally(lines, batch_id),
            lambda: self._advance_orders(lines, batch_id),
        )
        try:
            self._snapshots("reports").write(
                batch_id, compute_metrics_from_counts(line_counts, lambda: order_count)
            )
        except RefusedError as error:
            _log.warning("refresh %s publishes no report: %s", batch_id, error)
            self._snapshots("refusals").write(
                batch_id, build_rejection_metrics(self.spark, error)
            )

    def _advance_tally(self, lines: DataFrame, batch_id: str) -> DataFrame:
        def merge_counts(previous: DataFrame | None) -> DataFrame:
            if previous is None:
                return count_by_pricing_columns(lines)
            return (
                previous.unionByName(count_by_pricing_columns(lines))
                .groupBy(*PRICING_COLUMNS)
                .agg(F.sum("rows").alias("rows"))
            )

        return self._snapshots("tallies").advance(merge_counts, batch_id)

    def _advance_orders(self, lines: DataFrame, batch_id: str) -> int:
        line_store = self._snapshots("received")
        count_store = self._snapshots("order_counts")
        order_count = count_orders(lines)
        if (previous := count_store.before(batch_id)) is not None:
            earlier_lines = line_store.read(
                [name for name in line_store.names() if name < batch_id]
            )
            matched_lines = join_lookup(
                earlier_lines,
                lines.select("order_id").dropna().distinct(),
                ["order_id"],
                "semi",
            )
            order_count += previous.first().orders - count_orders(matched_lines)
        count_store.write(
            batch_id, dataframe_from_rows(self.spark, "orders bigint", [[order_count]])
        )
        return order_count
