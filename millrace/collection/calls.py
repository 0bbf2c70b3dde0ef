"""Per-task client for sending a batch of requests to a live service.

This code runs in Python workers. It depends only on the standard library and is serialized with the task, so the
package does not need to be installed on the executors.
"""

import asyncio
import http.client
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Awaitable, Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any, NamedTuple

# Error messages for failed attempts that have no exception message of their own.
TIMEOUT_MESSAGE = "no reply in time"
INVALID_JSON_MESSAGE = "the body is not well-formed JSON"
HTTP_ERROR_TEMPLATE = "HTTP %s: %s"

_READ_CHUNK_BYTES = 1 << 16


class Response(NamedTuple):
    """The status and body returned by one service call."""

    status: int
    body: str | None


class FetchResult(NamedTuple):
    """The result of a request's latest attempt."""

    attempts: int
    cause: str | None
    last_status: int | None = None
    last_body: str | None = None
    reason: str | None = None


Request = Mapping[str, Any]

# A call takes the request row and the attempt number. Any exception it raises counts as a connection failure.
Call = Callable[[Request, int], Awaitable[Response]]


class _SlotThreadPool(ThreadPoolExecutor):
    """Thread pool for blocking calls that tracks each concurrency slot's futures in ``started``."""

    def __init__(self, max_workers: int):
        super().__init__(max_workers)
        self.started: ContextVar[list[Future]] = ContextVar("started")

    def submit(self, fn: Callable, /, *args: Any) -> Future:
        future = super().submit(fn, *args)
        self.started.get([]).append(future)
        return future


@dataclass(frozen=True)
class BatchClient:
    """Fetches batches with at most ``slots`` concurrent calls. ``schedule`` holds (attempt, preceding delay) pairs."""

    call: Call
    slots: int
    schedule: Sequence[tuple[int, float]]
    timeout_seconds: float | None
    require_json: bool

    def fetch_all(self, requests: Sequence[Request]) -> list[FetchResult]:
        """Fetch all requests and return their results in input order."""
        return asyncio.run(self._in_waves(requests))

    async def _in_waves(self, requests: Sequence[Request]) -> list[FetchResult]:
        """Attempt all pending requests in rounds, so each backoff delay applies once per batch, not once per key."""
        thread_pool = _SlotThreadPool(self.slots)
        asyncio.get_running_loop().set_default_executor(thread_pool)
        results: dict[int, FetchResult] = {}
        pending = list(range(len(requests)))

        async def drain_queue(queue: Iterator[int], attempt: int) -> None:
            for index in queue:
                thread_pool.started.set(blocking_futures := [])
                results[index] = await self._try(requests[index], attempt)
                # A blocking call keeps running in its thread after a timeout. Hold its slot until it finishes, so it
                # still counts as in flight and no other request spends its timeout waiting for that thread.
                await asyncio.gather(
                    *map(asyncio.wrap_future, blocking_futures), return_exceptions=True
                )

        for attempt, delay_seconds in self.schedule:
            if not pending:
                break
            await asyncio.sleep(delay_seconds)
            shared_queue = iter(pending)
            await asyncio.gather(
                *(drain_queue(shared_queue, attempt) for _ in range(self.slots))
            )
            pending = [index for index in pending if results[index].cause]
        return [results[index] for index in range(len(requests))]

    async def _try(self, request: Request, attempt: int) -> FetchResult:
        try:
            async with asyncio.timeout(self.timeout_seconds):
                status, body = await self.call(request, attempt)
        except TimeoutError as error:
            return FetchResult(attempt, "timeout", reason=str(error) or TIMEOUT_MESSAGE)
        except Exception as error:
            return FetchResult(
                attempt, "no_reply", reason=str(error) or type(error).__name__
            )
        if not 200 <= status <= 299:
            return FetchResult(
                attempt,
                "bad_status",
                status,
                body,
                HTTP_ERROR_TEMPLATE % (status, body or ""),
            )
        if self.require_json and not _is_json(body):
            return FetchResult(attempt, "bad_json", status, body, INVALID_JSON_MESSAGE)
        return FetchResult(attempt, None, status, body)


def _is_json(body: str | None) -> bool:
    try:
        # By default Python accepts NaN and Infinity, which are not valid JSON; ``int`` rejects both.
        json.loads(body, parse_constant=int)
    except (TypeError, ValueError, RecursionError):
        return False
    return True


@dataclass(frozen=True)
class HttpGet:
    """Sends a GET to ``url_template``, replacing each ``{column}`` with the request's percent-encoded value."""

    url_template: str
    headers: Mapping[str, str]
    give_up_seconds: float
    open_url: Callable[..., Any]

    async def __call__(self, request: Request, attempt: int) -> Response:
        encoded_values = {
            name: urllib.parse.quote(str(value), safe="")
            for name, value in request.items()
        }
        return await asyncio.to_thread(
            self._get, self.url_template.format_map(encoded_values)
        )

    def _get(self, url: str) -> Response:
        deadline = time.monotonic() + self.give_up_seconds
        try:
            request = urllib.request.Request(url, headers=dict(self.headers))
            response = self.open_url(request, timeout=self.give_up_seconds)
        except urllib.error.HTTPError as error_response:
            response = error_response
        with response:
            chunks = []
            # The socket timeout resets on every byte received, so a slow response needs an overall deadline.
            while chunk := response.read1(_READ_CHUNK_BYTES):
                if time.monotonic() > deadline:
                    raise TimeoutError
                chunks.append(chunk)
            # A dropped connection looks like a normal EOF, except that fewer than Content-Length bytes were read.
            if remaining_bytes := getattr(response, "length", None):
                raise http.client.IncompleteRead(b"".join(chunks), remaining_bytes)
            return Response(
                response.status, b"".join(chunks).decode("utf-8", "replace")
            )
