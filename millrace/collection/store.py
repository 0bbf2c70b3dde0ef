"""Persist fetch results between runs, so that later runs retry only the failed requests."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.collection.fetching import Fetcher, FetchPolicy, fetch
from millrace.sources.snapshots import Snapshots, format_snapshot_name


@dataclass(frozen=True)
class CollectionStore:
    """Stores each run's results as a separate snapshot under ``location``.

    The current state is the successes from all runs plus the dead letters from the latest. Successes are therefore
    never refetched or rewritten, and committing a snapshot atomically removes recovered requests from the dead letters.
    """

    spark: SparkSession
    location: str
    key: str

    def collect(
        self, requests: DataFrame, fetcher: Fetcher, policy: FetchPolicy = FetchPolicy()
    ) -> None:
        """Run the initial fetch, unless a snapshot already exists."""
        if not self._runs.names():
            self._run(requests, fetcher, policy)

    def replay(self, fetcher: Fetcher, policy: FetchPolicy = FetchPolicy()) -> None:
        """Retry the dead letters. Each contains its full request, so the original table is not needed."""
        dead_letters_df = self._runs.latest().filter(~F.col("ok"))
        previous_attempts = dead_letters_df.agg(F.max("attempts")).first()[0]
        if previous_attempts is not None:
            self._run(
                dead_letters_df.select("request.*"),
                fetcher,
                replace(policy, earlier_tries=previous_attempts),
            )

    def outcomes(self) -> DataFrame:
        """Return one row per request with attempts, body or error, and ``outcome`` (collected, recovered or dead)."""
        snapshot_names = self._runs.names()
        is_success, run = F.col("ok"), F.col("run")
        current_df = self._runs.read(snapshot_names, name_column="run").filter(
            is_success | (run == snapshot_names[-1])
        )
        outcome = (
            F.when(~is_success, "dead")
            .when(run == format_snapshot_name(0), "collected")
            .otherwise("recovered")
        )
        return current_df.select(
            "request.*", outcome.alias("outcome"), "attempts", "body", "error"
        )

    @property
    def _runs(self) -> Snapshots:
        return Snapshots(self.spark, f"{self.location}/runs")

    def _run(self, requests: DataFrame, fetcher: Fetcher, policy: FetchPolicy) -> None:
        fetched_df = fetch(requests, self.key, fetcher, policy)
        snapshot_df = fetched_df.select(
            F.struct(*requests.columns).alias("request"),
            "ok",
            "attempts",
            "body",
            "error",
        )
        self._runs.write(self._runs.next_number(), snapshot_df)
