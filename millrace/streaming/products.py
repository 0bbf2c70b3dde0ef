"""Streaming ingestion for the product catalog."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millrace.collection.fetching import Fetcher
from millrace.collection.recorded import replay_recorded
from millrace.plans.products.catalog import (
    catalog_changes,
    catalog_summary,
    open_catalog,
)
from millrace.plans.products.loading import fetch_and_validate, write_by_status
from millrace.streaming.base import StreamingJob
from millrace.workspace import repartition_small_input


class CatalogLoad(StreamingJob):
    """Fetches and validates each micro-batch of requests, writes the results by status, and upserts valid products.

    Each batch writes only its changes rather than the full catalog, and replaying a batch is idempotent.
    """

    def start(
        self, requests: DataFrame, fetcher: Fetcher = replay_recorded
    ) -> StreamingQuery:
        return self._for_each_batch(requests, partial(self._load, fetcher))

    def catalog(self) -> DataFrame:
        """Return the catalog as of the latest micro-batch."""
        return open_catalog(self.spark, f"{self.output}/catalog").current()

    def current(self) -> DataFrame:
        """Return the catalog summary by category."""
        return catalog_summary(self.catalog())

    def _load(self, fetcher: Fetcher, requests: DataFrame, batch_id: str) -> None:
        validated_df = write_by_status(
            fetch_and_validate(repartition_small_input(requests), fetcher),
            f"{self.output}/fetched/batch={batch_id}",
        )
        open_catalog(self.spark, f"{self.output}/catalog").merge(
            catalog_changes(validated_df), batch_id
        )
