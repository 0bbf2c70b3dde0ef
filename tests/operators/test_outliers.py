import math

import numpy as np
import pyarrow as pa
import pytest

from millrace.operators.outliers import (
    Fences,
    drop_outliers,
    compute_iqr_bounds,
    trim_until_stable,
    winsorize,
)
from millrace.plans.orders.queries import repeated_outlier_trim
from tests.support import assert_rows_equal, run_duckdb, get_executed_plan, collect_rows


def column(spark, *values):
    return spark.createDataFrame(pa.table({"x": pa.array(values, pa.float64())}))


def trim_by_brute_force(values):
    values, steps = np.array(values), []
    while len(values):
        q1, q3 = np.quantile(values, [0.25, 0.75]).tolist()
        lower = q1 - 1.5 * (q3 - q1)
        upper = q3 + 1.5 * (q3 - q1)
        steps.append(
            (
                len(steps) + 1,
                len(values),
                lower,
                upper,
                int(sum(values < lower)),
                int(sum(values > upper)),
            )
        )
        if steps[-1][-2:] == (0, 0):
            break
        values = values[(lower <= values) & (values <= upper)]
    return steps


def test_drop_outliers_keeps_boundary_values_and_drops_missing_values(spark):
    df = column(spark, -1.5, -1, 2, 2, 3, 4, 4, 7, 7.5, None, math.nan, math.inf)
    assert compute_iqr_bounds(df, ["x"]) == {"x": (-1, 7)}
    assert sorted(x for (x,) in collect_rows(drop_outliers(df, "x"))) == [
        -1,
        2,
        2,
        3,
        4,
        4,
        7,
    ]


def test_outlier_filter_is_pushed_down_to_scan(spark, tmp_path):
    column(spark, 1, 2, 3, 10).write.parquet(f"{tmp_path}/t")
    assert "GreaterThanOrEqual(x,-2.75)" in get_executed_plan(
        drop_outliers(spark.read.parquet(f"{tmp_path}/t"), "x")
    )


def test_winsorize_preserves_rows_and_nulls(spark):
    clipped = winsorize(
        column(spark, -3, 0, 10, 1000, None, math.nan),
        ["x"],
        {"x": Fences(0, 10)},
        {"x": "moved"},
    )
    assert collect_rows(clipped) == [
        (0, True),
        (0, False),
        (10, False),
        (10, True),
        (None, False),
        (None, False),
    ]


def test_winsorize_clips_to_quartile_when_iqr_is_zero(spark):
    assert collect_rows(winsorize(column(spark, 0, 5, 5, 5, 5, 9), ["x"])) == [(5,)] * 6


@pytest.mark.parametrize(
    "values",
    [
        [],
        [3.0],
        2.0 ** np.arange(60),
        np.random.default_rng(2).standard_cauchy(30_000).round(2),
    ],
    ids=["empty", "single", "doubling", "heavy tails"],
)
def test_trimming_matches_repeated_filtering(spark, values):
    assert_rows_equal(
        trim_until_stable(column(spark, None, *values), "x"),
        trim_by_brute_force(values),
    )


def test_trimming_sample_orders_matches_brute_force(spark, tables):
    amounts = [
        amount
        for (amount,) in run_duckdb(
            tables, "SELECT amount FROM sales_wide WHERE isfinite(amount)"
        ).fetchall()
    ]
    assert_rows_equal(
        repeated_outlier_trim(spark, tables), trim_by_brute_force(amounts)
    )
