"""Fetch a response for each request and record failed requests as dead letters."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.collection.fetching import Fetcher, FetchPolicy, fetch
from millrace.collection.recorded import replay_recorded
from millrace.sources.documents import write_json_lines
from millrace.sources.parquet_files import write_parquet

_OUTCOME_COLUMNS = (
    "request_id",
    "item_id",
    "ok",
    "attempts",
    "backoff_ms",
    "body",
    "error",
)
_DEAD_LETTER_COLUMNS = (
    "request_id",
    "item_id",
    "cause",
    "last_status",
    "last_body",
    "error",
    "reason",
)


@dataclass(frozen=True)
class CollectionResult:
    """The stored outputs of a collection run: every request's outcome, and dead letters for the failures."""

    outcomes: DataFrame
    dead_letters: DataFrame

    def summary(self) -> DataFrame:
        """Count the requests, successes and failures."""
        ok = F.col("ok")
        return self.outcomes.agg(
            F.count("*").alias("requests"),
            F.count_if(ok).alias("successes"),
            F.count_if(~ok).alias("failures"),
        )


def run_collection(
    requests: DataFrame,
    output_dir: str,
    fetcher: Fetcher = replay_recorded,
    policy: FetchPolicy = FetchPolicy(),
) -> CollectionResult:
    """Fetch each request's ``item_id`` into ``output/outcomes``, and write the failures to ``output/dead_letters``.

    The dead letters are taken from the stored outcomes, so both stem from one and the same fetch.
    """
    fetched = fetch(requests, "item_id", fetcher, policy)
    failure_columns = (
        "cause",
        "reason",
        "last_status",
        F.when(~F.col("ok"), F.col("last_body")).alias("last_body"),
    )
    outcomes = write_parquet(
        fetched.select(*_OUTCOME_COLUMNS, *failure_columns), f"{output_dir}/outcomes"
    )
    return CollectionResult(
        outcomes.select(*_OUTCOME_COLUMNS),
        write_dead_letters(outcomes, f"{output_dir}/dead_letters"),
    )


def write_dead_letters(fetched: DataFrame, location: str) -> DataFrame:
    """Overwrite a JSON Lines output with the requests that exhausted their retries and their last failure details."""
    return write_json_lines(
        fetched.filter(~F.col("ok")).select(*_DEAD_LETTER_COLUMNS), location
    )


def retry_profile(fetched: DataFrame) -> DataFrame:
    """Count daily requests, successes on each of the first three attempts, dead letters and total attempts."""
    ok, attempts = F.col("ok"), F.col("attempts")
    attempt_columns = enumerate(("first_try", "second_try", "third_try"), start=1)
    return fetched.groupBy(F.col("requested_at").cast("date").alias("request_day")).agg(
        F.count("*").alias("requests"),
        *(
            F.count_if(ok & (attempts == attempt)).alias(name)
            for attempt, name in attempt_columns
        ),
        F.count_if(~ok).alias("dead_letters"),
        F.sum(attempts).alias("tries"),
    )
