"""Fetchers that call a live service from the executors, under a cluster-wide concurrency limit."""

import math
import string
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.collection import calls
from millrace.collection.fetching import FetchPolicy
from millrace.errors import InputError
from millrace.operators.table_rules import require_columns

cloudpickle.register_pickle_by_value(calls)

_RESULT_SCHEMA = (
    "attempts int, cause string, last_status int, last_body string, reason string"
)

# Fallback timeout for unresponsive connections when the policy does not set one.
_MAX_CALL_SECONDS = 300.0


@dataclass(frozen=True)
class ServiceFetcher:
    """Fetches with an asynchronous ``call`` that receives the request's ``columns`` (all columns by default).

    The policy's ``max_in_flight`` is divided evenly among the tasks, so the limit holds without any coordination
    between them. Speculative execution would exceed it, so leave ``spark.speculation`` off for these jobs.
    """

    call: calls.Call
    columns: Sequence[str] | None = None

    def __call__(self, requests: DataFrame, policy: FetchPolicy) -> DataFrame:
        parallelism = requests.sparkSession.sparkContext.defaultParallelism
        slots_per_task = math.ceil(policy.max_in_flight / parallelism)
        client = calls.BatchClient(
            self.call,
            slots_per_task,
            schedule=[
                (attempt, ms / 1000)
                for attempt, ms in zip(policy.attempts, [0, *policy.backoff.waits_ms])
            ],
            timeout_seconds=(
                None if policy.timeout_ms is None else policy.timeout_ms / 1000
            ),
            require_json=policy.require_json,
        )
        input_columns = list(requests.columns if self.columns is None else self.columns)
        result_schema = StructType.fromDDL(_RESULT_SCHEMA)
        arrow_schema = to_arrow_schema(result_schema)

        def fetch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                results = client.fetch_all(batch.select(input_columns).to_pylist())
                for index, arrow_field in enumerate(arrow_schema):
                    values = [result[index] for result in results]
                    batch = batch.append_column(
                        arrow_field, pa.array(values, arrow_field.type)
                    )
                yield batch

        repartitioned_df = requests.repartition(policy.max_in_flight // slots_per_task)
        return repartitioned_df.mapInArrow(
            fetch_batches, StructType([*requests.schema, *result_schema])
        )


@dataclass(frozen=True)
class HttpFetcher:
    """Fetches with HTTP GET from a URL template such as ``https://shop.example/products/{item_id}``.

    Set ``open_url`` to the ``open`` method of a urllib opener to use a proxy or a private certificate.
    """

    url_template: str
    headers: Mapping[str, str] = field(default_factory=dict)
    open_url: Callable[..., Any] = urllib.request.urlopen

    def __call__(self, requests: DataFrame, policy: FetchPolicy) -> DataFrame:
        template_columns = sorted(
            {
                name
                for _, name, _, _ in string.Formatter().parse(self.url_template)
                if name
            }
        )
        if not template_columns or not self.url_template.startswith(
            ("http://", "https://")
        ):
            raise InputError(
                f"a URL template needs http or https and a {{column}}: {self.url_template}"
            )
        timeout_seconds = (
            _MAX_CALL_SECONDS if policy.timeout_ms is None else policy.timeout_ms / 1000
        )
        call = calls.HttpGet(
            self.url_template, self.headers, timeout_seconds, self.open_url
        )
        return ServiceFetcher(call, template_columns)(
            require_columns(requests, template_columns), policy
        )
