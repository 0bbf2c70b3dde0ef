"""A fetcher that replays recorded responses, for backfills and dry runs.

Each request has a ``replies`` array with the status, latency and body of each attempt, in order. There are no network
calls or delays, so this fetcher is a plain projection with the same parallelism as the scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.collection.calls import (
    HTTP_ERROR_TEMPLATE,
    INVALID_JSON_MESSAGE,
    TIMEOUT_MESSAGE,
)
from millrace.collection.fetching import FetchPolicy
from millrace.functions.json_values import parse_json
from millrace.functions.text import null_to_empty
from millrace.operators.reshape import with_columns_no_pushdown

CONNECTION_ERROR_MESSAGE = "no connection"


def replay_recorded(requests: DataFrame, policy: FetchPolicy) -> DataFrame:
    """Simulate a live fetch of each request under ``policy`` using its recorded responses."""

    def get_response(attempt: Column) -> Column:
        return F.try_element_at("replies", attempt)

    def is_successful(attempt: int) -> Column:
        response = get_response(F.lit(attempt))
        response_ok = _response_error(response, policy).isNull()
        if not policy.require_json:
            return response_ok
        return (
            response_ok
            & parse_json(requests.sparkSession, response["body"]).isNotNull()
        )

    first_success = F.coalesce(
        *(F.when(is_successful(attempt), attempt) for attempt in policy.attempts)
    )
    successful_attempt = F.col("_succeeded_on")
    attempts = F.coalesce(successful_attempt, F.lit(policy.attempts[-1]))
    last_response = get_response(attempts)
    cause = _response_error(last_response, policy)
    reason = (
        F.when(cause == "no_reply", CONNECTION_ERROR_MESSAGE)
        .when(cause == "timeout", TIMEOUT_MESSAGE)
        .when(
            cause == "bad_status",
            F.format_string(
                HTTP_ERROR_TEMPLATE,
                last_response["http_status"],
                null_to_empty(last_response["body"]),
            ),
        )
        .otherwise(INVALID_JSON_MESSAGE)
    )
    result_columns = {
        "attempts": attempts,
        "cause": F.when(
            successful_attempt.isNull(), F.coalesce(cause, F.lit("bad_json"))
        ),
        "last_status": last_response["http_status"],
        "last_body": last_response["body"],
        "reason": F.when(successful_attempt.isNull(), reason),
    }
    return (
        with_columns_no_pushdown(requests, _succeeded_on=first_success)
        .withColumns(result_columns)
        .drop("_succeeded_on")
    )


def _response_error(response: Column, policy: FetchPolicy) -> Column:
    """Return a response's failure cause without inspecting its body, or null if there is none."""
    cause = F.when(response["http_status"].isNull(), "no_reply")
    if policy.timeout_ms is not None:
        cause = cause.when(
            response["latency_ms"].isNull()
            | (response["latency_ms"] > policy.timeout_ms),
            "timeout",
        )
    return cause.when(~response["http_status"].between(200, 299), "bad_status")
