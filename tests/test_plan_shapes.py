"""Test the query plan properties that drive cost at scale: column pruning, predicate pushdown and shuffle count."""

import re

import pytest

from millrace.plans.churn import queries as churn
from millrace.plans.events import queries as events
from millrace.plans.logs import queries as logs
from millrace.plans.orders import queries as orders
from millrace.plans.products.loading import fetch_and_validate
from millrace.plans.sales import queries as sales
from millrace.plans.sales.deliveries import merge_orders
from millrace.plans.uploads.loading import load_rows
from millrace.plans.users.feed import check_pages
from millrace.sources.tables import read_table
from tests.support import get_executed_plan, settings


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    ("query", "columns", "pushed_filter", "expected_shuffles"),
    [
        (
            events.purchase_refund_summary,
            "event_id event_type amount",
            "In(event_type",
            1,
        ),
        (
            events.sql_monthly_event_summary,
            "event_time event_type amount",
            "LessThanOrEqual(amount",
            1,
        ),
        (
            orders.region_category_bars,
            "region category amount",
            "LessThanOrEqual(amount",
            1,
        ),
        (orders.sales_random_split, "order_id amount", "LessThanOrEqual(amount", 0),
        (orders.sales_winsorize, "order_id quantity unit_price", "", 0),
        (logs.log_path_error_rates, "ip path status", "", 2),
        (sales.sales_price_imputation, "line_id region category unit_price", "", 0),
        (churn.churn_stratified_split, "customer_id churn", "", 0),
    ],
)
def test_query_prunes_columns_pushes_down_filters_and_limits_shuffles(
    spark, small_tables, query, columns, pushed_filter, expected_shuffles
):
    plan = get_executed_plan(query(spark, small_tables))
    ((scan_filters, read_schema),) = re.findall(
        r"PushedFilters: \[(.*)\], ReadSchema: struct<(.*)>", plan
    )
    assert re.findall(r"(\w+):", read_schema) == columns.split()
    assert pushed_filter in scan_filters and count_shuffles(plan) == expected_shuffles


@pytest.mark.parametrize(
    ("table", "step"),
    [
        ("user_pages", check_pages),
        ("product_requests", fetch_and_validate),
        ("csv_uploads", load_rows),
    ],
)
def test_parsing_table_with_many_splits_does_not_shuffle(
    spark, small_tables, table, step
):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16"}):
        assert (
            count_shuffles(
                get_executed_plan(step(read_table(spark, small_tables, table)))
            )
            == 0
        )


def test_merge_orders_does_not_shuffle_order_lines(spark, small_tables):
    history_df, feed_df = (
        read_table(spark, small_tables, name) for name in ("sales_raw", "sales_feed")
    )
    assert count_shuffles(get_executed_plan(merge_orders(history_df, feed_df))) == 0
