"""Check significance tests and distribution tables against their mathematical definitions."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace.operators import distributions
from millrace.operators.crosstabs import complete_grid, crosstab, pivot_grid
from millrace.operators.significance import (
    chi_square_test,
    pairwise_welch_tests,
    welch_test,
)
from tests.support import assert_rows_equal, collect_rows


def make_groups_df(spark, **groups):
    return spark.createDataFrame(
        [(key, float(x)) for key, xs in groups.items() for x in xs],
        "key string, x double",
    )


def make_contingency_df(spark, counts):
    rows = [
        (f"r{r}", f"c{c}")
        for (r, c), count in np.ndenumerate(counts)
        for _ in range(count)
    ]
    return spark.createDataFrame(
        [*rows, (None, "c0"), ("only with null", None)], "r string, c string"
    )


def test_welch_matches_hand_computed_result(spark):
    df = make_groups_df(spark, a=[0, 2, math.nan], b=[3, 5], other=[100])
    t = -3 / math.sqrt(2)
    result_df = welch_test(df, "x", F.col("key") == "a", F.col("key") == "b")
    assert_rows_equal(
        result_df, [(2, 2, 1.0, 4.0, t, 2.0, 1 - abs(t) / math.sqrt(2 + t * t), False)]
    )


@pytest.mark.usefixtures("either_plan")
def test_pairwise_welch_is_null_for_single_value_group_or_two_constant_groups(spark):
    df = make_groups_df(spark, a=[0.1] * 50, b=[0.7] * 30, c=[5], d=[1, 2, 3])
    results = {
        (row.key_a, row.key_b): row
        for row in pairwise_welch_tests(df, "x", "key").collect()
    }
    assert sorted(results) == [
        ("a", "b"),
        ("a", "c"),
        ("a", "d"),
        ("b", "c"),
        ("b", "d"),
        ("c", "d"),
    ]
    assert {pair for pair, row in results.items() if row[-4:] != (None,) * 4} == {
        ("a", "d"),
        ("b", "d"),
    }
    assert results["a", "d"].dof == pytest.approx(2)


@pytest.mark.parametrize(
    "counts",
    [
        [[12, 3], [5, 9]],
        [[9, 0], [0, 7]],
        [[5, 5], [5, 6]],
        [[4, 0, 7], [0, 9, 1], [3, 3, 0]],
        [[2, 4, 6], [1, 2, 3]],
    ],
    ids=[
        "2x2",
        "2x2 with empty cells",
        "within the correction",
        "3x3 with empty cells",
        "independent",
    ],
)
def test_chi_square_covers_all_cells(spark, counts):
    observed = np.array(counts)
    expected = np.outer(observed.sum(1), observed.sum(0)) / observed.sum()
    dof = (observed.shape[0] - 1) * (observed.shape[1] - 1)
    chi2 = float(
        (np.maximum(abs(observed - expected) - (dof == 1) / 2, 0) ** 2 / expected).sum()
    )
    p = {
        1: math.erfc(math.sqrt(chi2 / 2)),
        2: math.exp(-chi2 / 2),
        4: math.exp(-chi2 / 2) * (1 + chi2 / 2),
    }[dof]
    assert_rows_equal(
        chi_square_test(make_contingency_df(spark, observed), "r", "c"),
        [(int(observed.sum()), chi2, dof, p, p < 0.05)],
    )


def test_chi_square_is_null_for_tables_smaller_than_2x2(spark):
    assert collect_rows(
        chi_square_test(make_contingency_df(spark, [[3, 4]]), "r", "c")
    ) == [(7, None, None, None, None)]
    assert collect_rows(
        chi_square_test(make_contingency_df(spark, [[0]]).limit(0), "r", "c")
    ) == [(0, None, None, None, None)]


def test_crosstab_includes_empty_cells(spark):
    expected = [
        ("r0", "c0", 3, 2.25),
        ("r0", "c1", 0, 0.75),
        ("r1", "c0", 0, 0.75),
        ("r1", "c1", 1, 0.25),
    ]
    assert_rows_equal(
        crosstab(make_contingency_df(spark, [[3, 0], [0, 1]]), "r", "c"), expected
    )


def test_pivot_resolves_case_insensitive_column_name_collisions(spark, tmp_path):
    df = spark.createDataFrame(
        [("x", "a", 1), ("x", "A", 2), ("y", "r", 3), ("y", "s.t", 4)], ["r", "c", "n"]
    )
    pivot_grid(
        complete_grid(df, "r", "c", "n", F.col("n")).frame, "r", "c", "n"
    ).write.parquet(f"{tmp_path}/wide")
    stored_df = spark.read.parquet(f"{tmp_path}/wide")
    assert stored_df.columns == ["r", "A", "a (2)", "r (2)", "s.t"]
    assert_rows_equal(stored_df, [("x", 2, 1, 0, 0), ("y", 0, 0, 3, 4)])


@pytest.mark.parametrize(
    "values", [np.arange(301) / 100, np.arange(-7, 24) * 0.7, np.full(5, 4.0)]
)
def test_histogram_counts_match_reported_bin_edges(spark, values):
    bins = sorted(
        collect_rows(
            distributions.histogram(spark.createDataFrame(pa.table({"x": values})), "x")
        )
    )
    assert [bin_number for bin_number, *_ in bins] == list(range(1, 31))
    for bin_number, start, end, count in bins:
        assert count == sum((start <= values) & ((values < end) | (bin_number == 30)))
    assert sum(count for *_, count in bins) == len(values)


def test_kernel_density_is_accurate_far_from_observations(spark):
    values = np.append(np.random.default_rng(4).normal(0, 1, 3000).round(2), 16.0)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min(), values.max(), 200)
    expected = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(1) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    kde_df = distributions.kernel_density(
        spark.createDataFrame(pa.table({"x": values})), "x"
    ).orderBy("point_no")
    assert expected.min() < 1e-150
    assert [row.density for row in kde_df.collect()] == pytest.approx(
        expected, rel=1e-10, abs=0
    )


def test_constant_column_has_empty_density_and_null_correlation(spark):
    df = spark.range(90, numPartitions=7).select(
        F.col("id").alias("x"), F.lit(0.1).alias("flat")
    )
    assert distributions.kernel_density(df, "flat").isEmpty()
    expected = [
        ("x", "x", 90, 1.0),
        ("x", "flat", 90, None),
        ("flat", "x", 90, None),
        ("flat", "flat", 90, None),
    ]
    assert_rows_equal(distributions.correlation_matrix(df, ["x", "flat"]), expected)


@pytest.mark.parametrize("values_repeat", [True, False])
def test_box_plot_whiskers_end_at_observed_values(spark, values_repeat):
    df = make_groups_df(
        spark,
        a=[-9, -9, 0, 2, 2, 2, 3, 4, 4, 4, 6, 7, 7.5, math.nan],
        b=[5],
        c=[math.nan],
    )
    expected = [
        ("a", 13, 2.0, 3.0, 4.0, 0.0, 7.0, 2, 1),
        ("b", 1, 5.0, 5.0, 5.0, 5.0, 5.0, 0, 0),
    ]
    assert_rows_equal(
        distributions.box_summary(df, "key", "x", values_repeat=values_repeat), expected
    )
