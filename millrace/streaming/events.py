"""Daily purchase and refund aggregates over a stream of shop events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.operators.ranking import latest_per_key
from millrace.plans.events.summaries import summarize
from millrace.streaming.base import StreamingJob


class DailyEvents(StreamingJob):
    """Writes each batch's updated daily aggregates. State is just two rows per day, so late events are never dropped."""

    def start(self, events_df: DataFrame) -> StreamingQuery:
        daily_df = summarize(
            events_df, F.col("event_time").cast("date").alias("event_day"), "event_type"
        )
        return self._for_each_batch(daily_df, self._publish, mode="update")

    def current(self) -> DataFrame:
        """Return the latest aggregates for each day and event type."""
        updates_df = self._snapshots("days").read(name_column="batch")
        return latest_per_key(updates_df, ["event_day", "event_type"], ["batch"]).drop(
            "batch"
        )

    def _publish(self, updates_df: DataFrame, snapshot_name: str) -> None:
        self._snapshots("days").write(snapshot_name, updates_df)
