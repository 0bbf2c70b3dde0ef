"""Evaluate the full-size models on held-out rows from the sample tables."""

import math
from functools import partial

import numpy as np
import pytest

from millrace.ml.early_stopping import find_stopping_round
from millrace.plans.churn import queries as churn
from millrace.plans.churn.sql import CHURN_T_STATISTICS
from millrace.plans.orders import queries as orders
from millrace.plans.orders.sql import (
    OUTLIER_FREE_ORDERS,
    REGION_CATEGORY_CROSSTAB,
    REGION_PAIR_T_STATISTICS,
)
from millrace.streaming.queries import stream_churn_scoring
from tests.support import run_duckdb, run_actions_concurrently

pytestmark = pytest.mark.slow

QUERIES = (
    orders.sales_analysis,
    orders.sales_amount_holdout,
    orders.boosting_early_stop,
    churn.churn_analysis,
    churn.churn_forest_holdout,
    churn.churn_batch_scoring,
    stream_churn_scoring,
)


@pytest.fixture(scope="module")
def result_of(spark, tables):
    def run_query(query):
        return query(spark, tables).toArrow().to_pandas()

    futures = run_actions_concurrently(
        {query: partial(run_query, query) for query in QUERIES}
    )
    return lambda query: futures[query].result()


def auc(scored):
    positives, negatives = (
        scored.churn_probability[scored.label == label].to_numpy() for label in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_forest_meets_auc_threshold_on_held_out_subscribers(result_of):
    scored, (summary,) = (
        result_of(churn.churn_forest_holdout),
        result_of(churn.churn_analysis).itertuples(),
    )
    held_out = scored[scored.split == "test"]
    assert scored.customer_id.is_unique and scored.churn_probability.between(0, 1).all()
    assert (
        len(held_out)
        == summary.test_rows
        == math.ceil(len(scored) / 5)
        == len(scored) - summary.train_rows
    )
    assert summary.roc_auc == pytest.approx(auc(held_out)) and summary.roc_auc >= 0.72


def test_churn_analysis_runs_t_test_on_monthly_charges(result_of, tables):
    (summary,) = result_of(churn.churn_analysis).itertuples()
    expected = dict(
        run_duckdb(tables, CHURN_T_STATISTICS).select("feature, t_statistic").fetchall()
    )["monthly_charges"]
    assert (
        summary.bad_labels == 0
        and summary.t_statistic == pytest.approx(expected)
        and summary.chi2_p_value < 0.05
    )


def test_saved_forest_batch_and_streaming_scores_match(result_of, tables):
    batch, stream = (
        result_of(query).sort_values("customer_id")
        for query in (churn.churn_batch_scoring, stream_churn_scoring)
    )
    assert (
        len(batch)
        == run_duckdb(tables, "SELECT count(*) FROM telco_recent").fetchall()[0][0]
    )
    assert batch.reload_matches.all() and auc(batch) >= 0.65
    assert stream.churn_probability.tolist() == pytest.approx(
        batch.churn_probability.tolist()
    )


def test_boosting_meets_r2_threshold_on_held_out_amounts(result_of):
    scored = result_of(orders.sales_amount_holdout)
    held_out = scored[scored.split == "test"]
    assert (
        len(held_out) == math.ceil(len(scored) / 5)
        and np.isfinite(scored.predicted_amount).all()
    )
    assert (
        1
        - ((held_out.amount - held_out.predicted_amount) ** 2).mean()
        / held_out.amount.var(ddof=0)
        >= 0.85
    )


def test_sales_analysis_matches_reference_queries(result_of, tables):
    (summary,) = result_of(orders.sales_analysis).itertuples()
    pair = run_duckdb(tables, REGION_PAIR_T_STATISTICS).filter(
        "region_a = '부산' AND region_b = '서울'"
    )
    expected_chi2 = run_duckdb(tables, REGION_CATEGORY_CROSSTAB).aggregate(
        "sum(pow(observed - expected, 2) / expected)"
    )
    assert (
        summary.rows_after
        == len(run_duckdb(tables, OUTLIER_FREE_ORDERS))
        == summary.train_rows + summary.test_rows
    )
    assert summary.t_statistic == pytest.approx(
        -pair.select("t_statistic").fetchall()[0][0]
    )
    assert summary.chi2 == pytest.approx(expected_chi2.fetchall()[0][0])
    assert summary.r2 >= 0.85 and summary.mae <= summary.rmse and summary.reload_matches


def test_learning_curve_follows_early_stopping_rule(result_of, tables):
    curve = result_of(orders.boosting_early_stop).sort_values("round_no")
    row_count, stddev = (
        run_duckdb(tables, OUTLIER_FREE_ORDERS)
        .aggregate("count(*), stddev(amount)")
        .fetchall()[0]
    )
    errors = curve.validation_rmse.tolist()
    assert curve.round_no.tolist() == list(
        range(1, (find_stopping_round(errors) or 150) + 1)
    )
    assert curve.round_no[curve.is_best].tolist() == [errors.index(min(errors)) + 1]
    assert (
        set(curve.validation_rows) == {math.ceil(row_count / 10)}
        and min(errors) < 0.45 * stddev
    )
