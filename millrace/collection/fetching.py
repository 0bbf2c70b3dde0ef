"""The fetch operator and the policy shared by all fetchers."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.retries import Backoff


@dataclass(frozen=True)
class FetchPolicy:
    """Success criteria, retry settings and the cluster-wide concurrency limit for fetching.

    A successful attempt requires a 2xx status, a response within ``timeout_ms`` (if set) and, with ``require_json``,
    a valid JSON body. ``earlier_tries`` is the number of attempts made by previous runs.
    """

    backoff: Backoff = Backoff()
    timeout_ms: int | None = 2000
    require_json: bool = True
    max_in_flight: int = 10
    earlier_tries: int = 0

    def __post_init__(self) -> None:
        if self.max_in_flight < 1:
            raise ValueError("max_in_flight must be at least 1")

    @property
    def attempts(self) -> range:
        """This run's attempt numbers, 1-based and cumulative across runs."""
        return range(
            self.earlier_tries + 1, self.earlier_tries + self.backoff.tries + 1
        )


# A fetcher preserves every request row and adds five columns for its last attempt: ``attempts`` (the attempt number),
# ``last_status``, ``last_body``, ``cause`` (null on success, else 'no_reply', 'timeout', 'bad_status' or 'bad_json')
# and ``reason`` (a fetcher-specific error message).
Fetcher = Callable[[DataFrame, FetchPolicy], DataFrame]


def fetch(
    requests: DataFrame,
    key_column: str,
    fetcher: Fetcher,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Fetch every request, adding the fetcher's columns and ``ok``, ``backoff_ms``, ``body`` and ``error``.

    Failures are isolated per request. The result is lazy and every action refetches, so materialize it before
    splitting it into successes and dead letters. A retried task repeats its calls, so they must be idempotent.
    """
    is_success = F.col("cause").isNull()
    cumulative_backoff_ms = F.lit(list(accumulate(policy.backoff.waits_ms, initial=0)))
    error_message = F.format_string(
        f"{key_column}=%s failed after %s tries: %s", key_column, "attempts", "reason"
    )
    return fetcher(requests, policy).withColumns(
        {
            "ok": is_success,
            "backoff_ms": cumulative_backoff_ms[
                F.col("attempts") - policy.attempts.start
            ],
            "body": F.when(is_success, F.col("last_body")),
            "error": F.when(~is_success, error_message),
        }
    )
