"""Test helpers for comparing results and inspecting query plans."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.sources.tables import SCHEMAS
from millrace.workspace import BROADCAST_BYTES, SINGLE_TASK_BYTES

# Force large-table plans by disabling broadcast joins, single-task sorts and AQE partition coalescing.
LARGE_TABLE_CONF = {
    BROADCAST_BYTES: "0",
    SINGLE_TASK_BYTES: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}

# Summation order can push a floating-point sum to either side of a rounding tie. Only those sums are left unrounded.
_ROUND_UNLESS_TIED = """
CREATE MACRO round_unless_tied(x, digits) AS
    if(round_even(x * (1 - 1e-12), digits) = round_even(x * (1 + 1e-12), digits), round_even(x, digits), x)"""


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def write_table(data_dir: Path, name: str, rows: Iterable[Sequence[Any]]) -> None:
    """Write rows to Parquet using the named table's declared schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet")


def run_duckdb(data_dir: str | Path, sql: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in (Path(data_dir, f"{name}.parquet") for name in SCHEMAS):
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
    return connection.sql(sql)


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def evaluate(
    spark: SparkSession,
    column_fn: Callable,
    inputs: Iterable,
    input_type: str = "string",
) -> list:
    """Apply a column function to each input and return the results."""
    df = spark.createDataFrame([(value,) for value in inputs], f"x {input_type}")
    return [row[0] for row in df.select(column_fn(df.x)).collect()]


def assert_maps(
    spark: SparkSession, column_fn: Callable, cases: Mapping, input_type: str = "string"
) -> None:
    """Assert that a column function maps each key of ``cases`` to its value."""
    assert dict(zip(cases, evaluate(spark, column_fn, cases, input_type))) == cases


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    rounding: float = 0.0,
) -> None:
    """Assert that rows match in any order, allowing for floating-point error and expected ties rounded either way."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*pair, rounding)
            for pair in zip(row, expected_row, strict=True)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the DuckDB query result."""
    expected = run_duckdb(
        data_dir,
        f"{_ROUND_UNLESS_TIED}; {sql.replace('round_even(', 'round_unless_tied(')}",
    )
    assert df.columns == expected.columns
    rounding_step = (
        0.0 if "round_even" not in sql else 0.1 if "net_sales" in sql else 1.0
    )
    assert_rows_equal(df, expected.fetchall(), rounding_step)


def run_actions_concurrently[Key](
    actions: Mapping[Key, Callable[[], Any]],
) -> dict[Key, Future]:
    """Run actions concurrently and return their completed futures. A single small-table action leaves cores idle."""
    with ThreadPoolExecutor(6) as pool:
        return {key: pool.submit(action) for key, action in actions.items()}


def read_output_texts(output_dir: Path, pattern: str) -> list[str]:
    """Return the exact text of each Spark output file matching ``pattern``."""
    return [path.read_bytes().decode() for path in sorted(output_dir.glob(pattern))]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float | None)]
    floats = [float(f"{value:.9g}") for value in row if isinstance(value, float)]
    return [value is None for value in row], non_floats, floats


def _values_match(actual: Any, expected: Any, rounding: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        offsets = (0, rounding / 2, -rounding / 2)
        return any(
            math.isclose(actual, expected + offset, rel_tol=1e-9, abs_tol=1e-12)
            for offset in offsets
        )
    return type(actual) is type(expected) and actual == expected
