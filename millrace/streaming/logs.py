"""Streaming request counts over access logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.numeric import percent, total
from millrace.functions.text import null_to_empty
from millrace.operators.joins import with_group_aggregates
from millrace.operators.ranking import top_n_per_group
from millrace.plans.logs.traffic import (
    DEFAULT_TOP_N,
    HIGH_CARDINALITY_DIMENSIONS,
    order_by_requests_desc,
    is_server_error,
    count_requests,
)
from millrace.streaming.base import StreamingJob, state_on_disk
from millrace.workspace import measure


class StatusCounts(StreamingJob):
    """Publishes request counts per status, the total count and the server error rate after each micro-batch."""

    def start(self, logs: DataFrame) -> StreamingQuery:
        counts = logs.groupBy(null_to_empty(F.col("status")).alias("status")).agg(
            F.count("*").alias("requests")
        )
        return self._for_each_batch(counts, self._publish, mode="complete")

    def current(self) -> DataFrame:
        """Return the status counts as of the latest micro-batch."""
        return self._snapshots("counts").latest()

    def _publish(self, counts: DataFrame, batch_id: str) -> None:
        error_count = total(F.when(is_server_error(F.col("status")), F.col("requests")))
        with_totals = with_group_aggregates(
            measure(counts), [], total_requests=F.sum("requests"), errors=error_count
        ).frame
        with_error_rate = with_totals.withColumn(
            "server_error_pct", percent(F.col("errors"), F.col("total_requests"))
        )
        self._snapshots("counts").write(batch_id, with_error_rate.drop("errors"))


class BusiestKeys(StreamingJob):
    """Publishes the top five paths and IP addresses by exact cumulative request count after each micro-batch.

    Counts only increase, so every top key was either already in the top five or updated in this batch. Publishing
    therefore merges only the batch's updates into the previous result, regardless of the state store's size.
    """

    def start(self, logs: DataFrame) -> StreamingQuery:
        with state_on_disk(logs.sparkSession):
            return self._for_each_batch(
                count_requests(logs, HIGH_CARDINALITY_DIMENSIONS),
                self._publish,
                mode="update",
            )

    def current(self) -> DataFrame:
        """Return the top keys as of the latest micro-batch."""
        return (
            self._snapshots("leaders")
            .latest()
            .select("dimension", "place", "item", "requests")
        )

    def _publish(self, updated_counts: DataFrame, batch_id: str) -> None:
        def merge_top_keys(previous: DataFrame | None) -> DataFrame:
            batch_top_keys = _get_top_keys(updated_counts)
            if previous is None:
                return batch_top_keys
            candidates = batch_top_keys.unionByName(previous)
            return _get_top_keys(
                candidates.groupBy("dimension", "item").agg(
                    F.max("requests").alias("requests")
                )
            )

        self._snapshots("leaders").advance(merge_top_keys, batch_id)


def _get_top_keys(counts: DataFrame) -> DataFrame:
    return top_n_per_group(
        counts, ["dimension"], order_by_requests_desc(), DEFAULT_TOP_N
    )
