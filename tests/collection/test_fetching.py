"""Tests for fetching from stubbed services. All responses are synthetic, and no test opens a network connection."""

import asyncio
import http.client
import io
import json
import time
import urllib.error
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from millrace.collection.calls import (
    TIMEOUT_MESSAGE,
    BatchClient,
    HttpGet,
    FetchResult,
    Response,
)
from millrace.collection.fetching import FetchPolicy, fetch
from millrace.collection.recorded import replay_recorded
from millrace.collection.service import HttpFetcher, ServiceFetcher
from millrace.collection.store import CollectionStore
from millrace.errors import InputError, MissingColumnsError
from millrace.plans.products.collecting import run_collection
from millrace.plans.products.loading import LOAD_POLICY
from millrace.sources.tables import read_table
from tests import awkward_tables
from tests.support import assert_rows_equal, collect_rows


def requests(spark, count):
    return spark.range(count).select(
        F.col("id").alias("request_id"), F.col("id").alias("item_id")
    )


def test_transient_failures_recover_and_permanent_failures_are_dead_lettered(
    spark, tmp_path
):
    async def call(request, attempt):
        if request["item_id"] in (23, 47) or (request["item_id"] % 17, attempt) == (
            0,
            1,
        ):
            raise ConnectionError("name not resolved")
        return Response(200, "{}")

    collection = run_collection(
        requests(spark, 60), str(tmp_path), ServiceFetcher(call)
    )
    assert collect_rows(collection.summary()) == [(60, 58, 2)]
    assert_rows_equal(
        collection.outcomes.groupBy("attempts", "backoff_ms").count(),
        [(1, 0, 54), (2, 50, 4), (3, 150, 2)],
    )
    assert_rows_equal(
        collection.dead_letters.select("reason", "error"),
        [
            (
                "name not resolved",
                f"item_id={item} failed after 3 tries: name not resolved",
            )
            for item in (23, 47)
        ],
    )


@pytest.mark.parametrize(
    "policy", [FetchPolicy(), FetchPolicy(earlier_tries=3), LOAD_POLICY]
)
def test_live_and_recorded_fetchers_return_same_outcomes(spark, tmp_path, policy):
    timeout_ms = policy.timeout_ms

    async def call(request, attempt):
        response = dict(enumerate(request["replies"] or [], 1)).get(attempt) or {}
        if (status := response.get("http_status")) is None:
            raise ConnectionError("no connection")
        if timeout_ms and (
            response["latency_ms"] is None or response["latency_ms"] > timeout_ms
        ):
            raise TimeoutError
        return Response(status, response["body"])

    awkward_tables.write_odd(tmp_path)
    requests_df = read_table(spark, str(tmp_path), "product_requests")
    live_df, recorded_df = (
        fetch(requests_df, "item_id", fetcher, policy)
        for fetcher in (ServiceFetcher(call), replay_recorded)
    )
    assert live_df.dtypes == recorded_df.dtypes
    # Recordings include responses that arrived after the timeout, which a live client never receives.
    no_response = F.col("cause").isin("timeout", "no_reply")
    masked_columns = {
        name: F.when(no_response, None).otherwise(F.col(name))
        for name in ("last_status", "last_body")
    }
    assert_rows_equal(live_df, collect_rows(recorded_df.withColumns(masked_columns)))


@pytest.mark.parametrize("limit", [1, 5, 21])
def test_concurrency_limit_is_enforced_across_tasks(spark, limit):
    async def call(request, attempt):
        start_time = time.monotonic()
        await asyncio.sleep(0.05)
        return Response(200, json.dumps([start_time, time.monotonic()]))

    fetched_df = fetch(
        requests(spark, 8 * limit),
        "item_id",
        ServiceFetcher(call),
        FetchPolicy(max_in_flight=limit),
    )
    events = sorted(
        event
        for row in fetched_df.collect()
        for event in zip(json.loads(row.body), (1, -1))
    )
    assert min(limit, 2) <= max(accumulate(delta for _, delta in events)) <= limit


def test_hanging_call_times_out_and_retries_with_backoff():
    start_times = {}

    async def call(request, attempt):
        start_times[attempt] = time.monotonic()
        await asyncio.sleep(60 * request["hangs"])
        return Response(200, "1")

    client = BatchClient(
        call,
        2,
        schedule=[(1, 0), (2, 0.05), (3, 0.1)],
        timeout_seconds=0.02,
        require_json=True,
    )
    hanging, healthy = client.fetch_all([{"hangs": 1}, {"hangs": 0}])
    assert (hanging, healthy) == (
        FetchResult(3, "timeout", reason=TIMEOUT_MESSAGE),
        FetchResult(1, None, 200, "1"),
    )
    assert (
        start_times[2] - start_times[1] >= 0.05
        and start_times[3] - start_times[2] >= 0.1
    )


def test_blocking_call_does_not_fail_other_requests_or_exceed_concurrency_limit():
    in_flight_deltas = []

    def blocking_get(seconds):
        in_flight_deltas.append(1)
        time.sleep(seconds)
        in_flight_deltas.append(-1)
        return Response(200, "1")

    async def call(request, attempt):
        return await asyncio.to_thread(blocking_get, request["seconds"])

    client = BatchClient(
        call, 1, schedule=[(1, 0), (2, 0)], timeout_seconds=0.3, require_json=True
    )
    outcomes = client.fetch_all([{"seconds": 1.5}, {"seconds": 0}, {"seconds": 0}])
    assert [outcome[:2] for outcome in outcomes] == [
        (2, "timeout"),
        (1, None),
        (1, None),
    ]
    assert max(accumulate(in_flight_deltas)) == 1


def test_truncated_response_is_retried():
    bodies = [b"cut", b"whole"]

    def open_url(request, timeout):
        raw_response = io.BytesIO(
            b"HTTP/1.1 200 OK\r\nContent-Length: 5\r\n\r\n" + bodies.pop(0)
        )
        response = http.client.HTTPResponse(
            SimpleNamespace(makefile=lambda mode: raw_response)
        )
        response.begin()
        return response

    client = BatchClient(
        HttpGet("https://shop.example/{item}", {}, 5, open_url),
        1,
        [(1, 0), (2, 0)],
        None,
        False,
    )
    assert client.fetch_all([{"item": 1}]) == [FetchResult(2, None, 200, "whole")]


def test_http_fetcher_renders_url_template_and_preserves_error_bodies(spark):
    def open_url(request, timeout):
        if request.full_url.endswith("/gone"):
            raise urllib.error.HTTPError(
                request.full_url, 404, "gone", {}, io.BytesIO("없음".encode())
            )
        response = io.BytesIO(
            json.dumps(
                [request.full_url, request.get_header("Accept"), timeout]
            ).encode()
        )
        response.status = 200
        return response

    requests_df = spark.createDataFrame([("a/b?c 가",), ("gone",)], "item string")
    fetcher = HttpFetcher(
        "https://shop.example/items/{item}", {"Accept": "application/json"}, open_url
    )
    expected_body = json.dumps(
        ["https://shop.example/items/a%2Fb%3Fc%20%EA%B0%80", "application/json", 2.0]
    )
    outcomes = fetch(requests_df, "item", fetcher).select(
        "cause", "last_status", "last_body"
    )
    assert_rows_equal(
        outcomes, [(None, 200, expected_body), ("bad_status", 404, "없음")]
    )


def test_slow_http_response_times_out():
    class SlowResponse(io.BytesIO):
        def read1(self, size):
            time.sleep(0.005)
            return b" "

    call = HttpGet(
        "https://shop.example/{item}", {}, 0.05, lambda request, timeout: SlowResponse()
    )
    assert BatchClient(call, 1, [(1, 0)], None, False).fetch_all([{"item": 1}]) == [
        FetchResult(1, "timeout", reason=TIMEOUT_MESSAGE)
    ]


def test_url_template_requires_http_scheme_and_existing_columns(spark):
    for template, error in [
        ("file:///{item_id}", InputError),
        ("https://a.example/{other}", MissingColumnsError),
    ]:
        with pytest.raises(error):
            fetch(requests(spark, 1), "item_id", HttpFetcher(template))


def test_store_does_not_refetch_successful_requests(spark, tmp_path):
    call_log = tmp_path / "calls.log"

    async def call(request, attempt):
        with call_log.open("a") as file:
            file.write(f"{request['item_id']}/{attempt} ")
        return Response(200 if attempt > 3 * request["item_id"] else 503, "{}")

    def failing_fetcher(df, policy):
        return ServiceFetcher(call)(
            df.filter(F.raise_error("stopped").isNull()), policy
        )

    store = CollectionStore(spark, f"{tmp_path}/store", key="item_id")
    for _ in range(2):
        store.collect(requests(spark, 3), ServiceFetcher(call))
    with pytest.raises(Exception, match="stopped"):
        store.replay(failing_fetcher)
    store.replay(ServiceFetcher(call))
    state_columns = "item_id", "outcome", "attempts"
    assert_rows_equal(
        store.outcomes().select(*state_columns),
        [(0, "collected", 1), (1, "recovered", 4), (2, "dead", 6)],
    )

    for _ in range(2):
        store.replay(ServiceFetcher(call))
    assert_rows_equal(
        store.outcomes().select(*state_columns),
        [(0, "collected", 1), (1, "recovered", 4), (2, "recovered", 7)],
    )
    assert sorted(call_log.read_text().split()) == [
        f"{item}/{attempt}" for item in range(3) for attempt in range(1, 3 * item + 2)
    ]
