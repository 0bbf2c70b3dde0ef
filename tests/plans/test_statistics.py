"""Tests for queries that reference SQL only partly covers: p-values and approximations with error bounds."""

import math

import numpy as np
import pytest

from millrace.plans.churn import queries as churn
from millrace.plans.churn import sql as churn_sql
from millrace.plans.logs import queries as logs
from millrace.plans.logs import sql as logs_sql
from millrace.plans.orders import queries as orders
from millrace.plans.orders import sql as orders_sql
from millrace.plans.sales import queries as sales
from millrace.plans.sales import sql as sales_sql
from tests import awkward_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    run_duckdb,
    collect_rows,
)


@pytest.fixture(scope="module", params=["sample", "odd", "nulls", "empty"])
def data_dir(request, spark, tables, tmp_path_factory):
    if request.param == "sample":
        return tables
    tmp_dir = tmp_path_factory.mktemp(request.param)
    getattr(awkward_tables, f"write_{request.param}")(tmp_dir)
    return str(tmp_dir)


def student_tail_by_integration(t, dof):
    """Compute the two-sided p-value of Student's t-distribution by numerical integration.

    After substituting t = sqrt(dof) tan(angle), the density is proportional to cos(angle)^(dof - 1).
    """

    def integrate_from(start):
        step = (math.pi / 2 - start) / 200_000
        return (
            np.cos(start + step * (np.arange(200_000) + 0.5)) ** (dof - 1)
        ).sum() * step

    return integrate_from(math.atan(abs(t) / math.sqrt(dof))) / integrate_from(0)


def assert_within_rank_error(estimate, values, probability):
    rank_error = 0.001 + 2 / len(values)
    low, high = np.quantile(
        values, [max(probability - rank_error, 0), min(probability + rank_error, 1)]
    )
    assert low <= estimate <= high


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (churn.churn_feature_t_tests, churn_sql.CHURN_T_STATISTICS),
        (orders.region_pair_t_tests, orders_sql.REGION_PAIR_T_STATISTICS),
    ],
    ids=["churn", "regions"],
)
def test_t_tests_match_reference_statistics_and_p_values(spark, data_dir, query, sql):
    results = query(spark, data_dir).collect()
    assert_rows_equal(
        [row[:-2] for row in results], run_duckdb(data_dir, sql).fetchall()
    )
    for row in results:
        if row.dof is None:
            assert row.p_value is None and row.significant is None
        else:
            expected = student_tail_by_integration(row.t_statistic, row.dof)
            assert row.p_value == pytest.approx(
                expected, rel=1e-5, abs=0
            ) and row.significant == (expected < 0.05)


def test_chi_square_statistics_match_reference_sql(spark, data_dir):
    results_df = churn.churn_feature_chi_square(spark, data_dir).drop(
        "p_value", "significant"
    )
    assert_matches_sql(results_df, data_dir, churn_sql.CHURN_CHI_SQUARE_STATISTICS)
    expected = run_duckdb(data_dir, orders_sql.REGION_CATEGORY_CROSSTAB).aggregate(
        "sum(pow(observed - expected, 2) / expected)"
    )
    assert_rows_equal(
        orders.region_category_independence(spark, data_dir).select("chi2"),
        expected.fetchall(),
    )


def test_sales_summary_matches_reference_sql(spark, data_dir):
    expected = run_duckdb(data_dir, orders_sql.OUTLIER_FREE_SALES_SUMMARY).select(
        "region, category, 'same', total_sales"
    )
    comparison_df = orders.sql_summary_agreement(spark, data_dir)
    assert_rows_equal(
        comparison_df.select("region", "category", "verdict", "sql_total_sales"),
        expected.fetchall(),
    )


def test_approx_frequent_log_keys_are_within_error_bounds(spark, data_dir):
    counts = {
        (dimension, item): n
        for dimension, item, n in run_duckdb(
            data_dir, logs_sql.LOG_FREQUENCY_TABLES
        ).fetchall()
    }
    total = counts["total", "all"]
    estimates = {
        (row.dimension, row.item): row
        for row in logs.approx_frequent_log_keys(spark, data_dir).collect()
    }
    assert estimates.keys() >= {
        key
        for key, n in counts.items()
        if key[0] in ("path", "ip") and n >= 0.005 * total
    }
    for key, row in estimates.items():
        assert counts[key] >= 0.004 * total and row.total_requests == total
        assert abs(row.request_estimate - counts[key]) <= 0.001 * total


def test_approx_price_quartiles_are_within_rank_error(spark, data_dir):
    prices = dict(run_duckdb(data_dir, sales_sql.CATEGORY_PRICES).fetchall())
    estimates = collect_rows(sales.approx_category_price_quartiles(spark, data_dir))
    assert_rows_equal(
        [row[:2] for row in estimates],
        [(category, len(values or [])) for category, values in prices.items()],
    )
    for category, count, *quartiles in estimates:
        assert quartiles == (sorted(quartiles) if count else [None] * 3)
        for estimate, probability in zip(quartiles if count else [], (0.25, 0.5, 0.75)):
            assert_within_rank_error(estimate, prices[category], probability)


def test_approx_order_counts_are_within_tolerance(spark, data_dir):
    exact_counts = {
        row[:3]: row[3]
        for row in run_duckdb(data_dir, sales_sql.EXACT_ORDER_COUNTS).fetchall()
    }
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(sales.approx_order_counts(spark, data_dir))
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05)


def test_approx_summary_is_exact_given_estimated_quartiles(spark, data_dir):
    amounts = [
        row[0]
        for row in run_duckdb(
            data_dir, "SELECT amount FROM sales_wide WHERE isfinite(amount)"
        ).fetchall()
    ]
    summary = orders.approx_outlier_free_summary(spark, data_dir).collect()
    assert bool(summary) == bool(amounts)
    for q1, q3 in {(row.q1, row.q3) for row in summary}:
        assert_within_rank_error(q1, amounts, 0.25)
        assert_within_rank_error(q3, amounts, 0.75)
        inliers_sql = f"FROM sales_wide WHERE amount BETWEEN {q1 - 1.5 * (q3 - q1)} AND {q3 + 1.5 * (q3 - q1)}"
        expected = run_duckdb(
            data_dir,
            f"SELECT region, category, sum(amount), avg(amount), count(*) {inliers_sql} GROUP BY ALL",
        )
        assert_rows_equal([row[:2] + row[4:] for row in summary], expected.fetchall())
