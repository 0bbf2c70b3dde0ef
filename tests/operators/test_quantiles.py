"""Tests for exact quantiles, using NumPy as the reference."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace.errors import InputError
from millrace.operators import order_statistics
from millrace.operators.order_statistics import query_order_statistics, column_quantiles
from millrace.operators.quantiles import (
    count_values,
    group_quantiles,
    group_quantiles_from_counts,
)
from tests.support import assert_rows_equal

LEVELS = [0, 0.1, 0.25, 0.5, 0.75, 1]


def make_distributions(size):
    rng = np.random.default_rng(1)
    return {
        "skewed": rng.lognormal(10, 3, size),
        "both signs": rng.normal(0, 1, size).round(3),
        "one cell": 1e9 + rng.random(size),
        "neighbouring doubles": 1 + rng.integers(0, 50, size) * 2.0**-52,
        "a third equal": np.where(rng.random(size) < 1 / 3, 0.5, rng.random(size)),
        "all magnitudes": rng.choice([-1, 1], size)
        * 10.0 ** rng.uniform(-320, 300, size),
        "constant": np.full(size, 7.1),
    }


@pytest.fixture
def scans(monkeypatch):
    """Record the number of histogram buckets returned by each scan."""
    histogram_sizes = []
    count_cells = order_statistics._count_cells

    def record_scan(*args):
        buckets = count_cells(*args)
        histogram_sizes.append(len(buckets))
        return buckets

    monkeypatch.setattr(order_statistics, "_count_cells", record_scan)
    return histogram_sizes


@pytest.mark.parametrize("pieces", [1 << 17, 1 << 9], ids=["one split", "many splits"])
def test_column_quantiles_are_exact_for_any_distribution(spark, monkeypatch, pieces):
    monkeypatch.setattr(order_statistics, "_PIECES_PER_SCAN", pieces)
    columns = make_distributions(20_000)
    actual = column_quantiles(
        spark.createDataFrame(pa.table(columns)), list(columns), LEVELS
    )
    for name, values in columns.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, LEVELS), rel=1e-12, abs=0
        ), name


def test_both_interpolation_methods_ignore_null_and_non_finite_values(spark):
    values = 1.0, 2.0, 3.0, 10.0, None, math.nan, -math.inf
    df = spark.createDataFrame([(x, None) for x in values], "x double, y int")
    assert column_quantiles(df, ["x", "y"], [0.25, 0.5, 0.75]) == {
        "x": [1.75, 2.5, 4.75],
        "y": [None] * 3,
    }
    assert column_quantiles(df, ["x"], [0.25, 0.5, 0.75], "nearest") == {"x": [2, 3, 3]}


def test_weights_are_treated_as_row_frequencies(spark):
    df = spark.createDataFrame(
        [(1.0, 10**12), (2.0, 1), (9.0, 10**12 - 1)], "x double, rows long"
    )
    assert column_quantiles(df, ["x"], [0.5], weight=F.col("rows")) == {"x": [1.5]}


def test_high_cardinality_column_needs_two_scans_and_few_buckets(spark, scans):
    assert column_quantiles(spark.range(3_000_001), ["id"], [0.25, 0.75]) == {
        "id": [750_000, 2_250_000]
    }
    assert len(scans) == 2 and sum(scans) < 50_000


def test_ranks_between_uses_inclusive_bounds(spark):
    df = spark.range(1000).select((F.floor(F.col("id") / 2) + 1e6).alias("x"))

    def get_rank_ranges(columns):
        return [
            columns["x"].ranks_between(low, high)
            for low, high in [(1e6 + 3, 1e6 + 5), (0, 1), (-1e9, 1e9)]
        ]

    assert query_order_statistics(df, {"x": F.col("x")}, get_rank_ranges) == [
        range(6, 12),
        range(0),
        range(1000),
    ]


def test_raises_when_input_changes_between_scans(spark):
    now = F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("double")
    with pytest.raises(InputError, match="changed"):
        column_quantiles(spark.range(1000).select(now.alias("x")), ["x"], [0.5])


def test_rejects_quantile_level_outside_0_to_1(spark):
    with pytest.raises(ValueError):
        column_quantiles(spark.range(3), ["id"], [25])


@pytest.mark.usefixtures("either_plan")
def test_group_quantiles_are_exact_from_rows_and_value_counts(spark):
    groups = make_distributions(1001) | {
        None: np.array([4.0]),
        "hot": np.arange(9000.0),
    }
    pandas_df = pd.concat(
        pd.DataFrame({"key": key, "x": values}) for key, values in groups.items()
    )
    df = spark.createDataFrame(pa.Table.from_pandas(pandas_df, preserve_index=False))
    df = df.union(
        spark.createDataFrame([("hot", None), ("no values", None)], df.schema)
    )
    levels = {f"q{i}": level for i, level in enumerate(LEVELS)}
    expected = [
        (key, *np.quantile(values, LEVELS).tolist()) for key, values in groups.items()
    ]

    assert_rows_equal(group_quantiles(df, ["key"], "x", levels), expected)
    from_counts = group_quantiles_from_counts(
        count_values(df, ["key"], "x"), ["key"], "x", levels
    )
    assert_rows_equal(from_counts, [*expected, ("no values", *[None] * len(LEVELS))])
