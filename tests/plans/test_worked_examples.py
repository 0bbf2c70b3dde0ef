"""Check queries against hand-calculated results on synthetic rows, and verify that missing columns are rejected."""

import json
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from millrace.errors import MissingColumnsError
from millrace.plans.churn.queries import churn_analysis
from millrace.plans.events.queries import event_summary_by_product_category
from millrace.plans.logs.queries import access_log_report, log_path_error_rates
from millrace.plans.orders.queries import monthly_sales, quartile_rule_comparison
from millrace.plans.orders.summaries import sales_overview
from millrace.plans.products.queries import fetch_retry_profile
from millrace.plans.sales.queries import (
    cleaning_rule_drift,
    daily_sales_report,
    monthly_sales_kpis,
)
from millrace.plans.users.queries import user_error_summary
from millrace.sources.files import list_matching_paths
from millrace.sources.tables import read_table, table_path
from millrace.streaming.queries import stream_report_refresh
from millrace.workspace import ensure_shared_dir
from tests.support import assert_rows_equal, write_table

USER = {
    "id": 1,
    "username": "u",
    "email": "u@example.org",
    "age": 30,
    "is_active": True,
    "signup_date": "2025-01-01",
    "profile": {"country": "XA", "tier": "pro", "score": 1},
    "tags": [],
}


def product(category):
    return (
        200,
        10,
        json.dumps({"id": 1, "name": "n", "category": category, "price": 1}),
    )


def replies(*attempts):
    return [
        dict(zip(("http_status", "latency_ms", "body"), response))
        for response in attempts
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    first_ts = datetime(2025, 10, 1, 23)
    second_ts = datetime(2025, 10, 2)
    amounts = {"2024-01-31": [1, 2], "2024-03-01": [3, 9], "soon": [4, 5]}
    tables = {
        "web_logs": [
            ("a", "2025-11-03T14:05:09", "/x?q=1", "500", None),
            ("a", "2025-11-03T14:59:59", "/x", "200", None),
            ("b", "2025-11-04T09:00:00", "/x", "200", None),
            (None, None, "/y", " 500", None),
        ],
        "sales_wide": [
            (n, day, "r", "c", *[None] * 5, float(n))
            for day, values in amounts.items()
            for n in values
        ],
        "sales_raw": [
            ("o1", "2025-01-05", "r", "tea", "2", "1000", "0.5"),
            ("o1", "2025-01-06", "r", "tea", "2", "3000", None),
            ("o2", "never", "r", "tea", "2", None, "0"),
        ],
        "sales_feed": [(1, 1, first_ts, "o3", None, "r", "jam", "2", "2000", "0")],
        "user_pages": [
            (
                1,
                first_ts,
                json.dumps({"results": [USER, USER | {"tags": [1, 2], "age": 0}]}),
            ),
            (2, first_ts, json.dumps({"results": [USER, USER | {"age": 121}]})),
            (3, first_ts, "<html>"),
        ],
        "product_requests": [
            (1, 7, first_ts, replies(product("Old"))),
            (2, 7, second_ts, replies((503, 10, ""), product(" TEA "))),
            (3, 8, second_ts, replies((200, 2001, "{}"))),
        ],
        "shop_events": [
            (1, first_ts, 7, "purchase", 10.0),
            (None, first_ts, 7, "purchase", 20.0),
            (3, first_ts, 8, "refund", 4.0),
            (4, first_ts, 7, "view", 99.0),
        ],
    }
    path = tmp_path_factory.mktemp("worked")
    for name, rows in tables.items():
        write_table(path, name, rows)
    return str(path)


EXPECTED_RESULTS = {
    access_log_report: [
        ("total", "all", None, 4, 100.0),
        ("server_errors", "all", None, 1, 25.0),
        *[
            ("status", "200", None, 2, 50.0),
            ("status", "500", None, 1, 25.0),
            ("status", " 500", None, 1, 25.0),
        ],
        *[
            ("hour", "14", None, 2, 50.0),
            ("hour", "09", None, 1, 25.0),
            ("hour", "", None, 1, 25.0),
        ],
        *[
            ("top_path", "/x", 1, 2, 50.0),
            ("top_path", "/x?q=1", 2, 1, 25.0),
            ("top_path", "/y", 3, 1, 25.0),
        ],
        *[
            ("top_ip", "a", 1, 2, 50.0),
            ("top_ip", "", 2, 1, 25.0),
            ("top_ip", "b", 3, 1, 25.0),
        ],
    ],
    log_path_error_rates: [("/x", 3, 2, 1, 100 / 3), ("/y", 1, 1, 0, 0.0)],
    # For 1, 2, 3, 4, 5 and 9, the upper IQR fence is 8.5 with linear interpolation and 9.5 with the nearest method.
    quartile_rule_comparison: [
        ("linear", 2.25, 4.75, 5, 15.0, 1),
        ("nearest", 2.0, 5.0, 6, 24.0, 1),
    ],
    monthly_sales: [
        (date(2024, 1, 1), 3.0, 2),
        (date(2024, 2, 1), 0.0, 0),
        (date(2024, 3, 1), 3.0, 1),
    ],
    monthly_sales_kpis: [
        ("2025-01", 7000.0, 1, 7000.0, "7,000원", "1건"),
        ("unknown", 4000.0, 1, 4000.0, "4,000원", "1건"),
    ],
    cleaning_rule_drift: [
        ("price_median", "tea", 2000.0, None, "only_history"),
        ("price_median", "jam", None, 2000.0, "only_feed"),
        ("price_fallback", "unit_price", 2000.0, 2000.0, "same"),
        ("lower_fence", "unit_price", 0.0, 2000.0, "differs"),
        ("upper_fence", "unit_price", 4000.0, 2000.0, "differs"),
        ("lower_fence", "quantity", 2.0, 2.0, "same"),
        ("upper_fence", "quantity", 2.0, 2.0, "same"),
    ],
    user_error_summary: [
        ("age", "range", 2, 2, 2, 50.0),
        ("tags.*", "type", 2, 1, 1, 25.0),
    ],
    fetch_retry_profile: [
        (date(2025, 10, 1), 1, 1, 0, 0, 0, 1),
        (date(2025, 10, 2), 2, 0, 1, 0, 1, 5),
    ],
    event_summary_by_product_category: [
        ("purchase", "tea", 1, 15.0),
        ("refund", None, 1, 4.0),
    ],
}


@pytest.mark.parametrize("query", EXPECTED_RESULTS, ids=lambda query: query.__name__)
def test_query_matches_hand_calculated_result(spark, folder, query):
    assert_rows_equal(query(spark, folder), EXPECTED_RESULTS[query])


def test_sales_overview_counts_rows_before_and_after_filtering(spark, folder):
    assert_rows_equal(
        sales_overview(read_table(spark, folder, "sales_wide")).row_counts, [(6, 5)]
    )


@pytest.mark.parametrize(
    ("query", "absent"),
    [
        (daily_sales_report, "discount, order_id"),
        (stream_report_refresh, "discount, order_id"),
        (churn_analysis, "churn, contract"),
    ],
)
def test_missing_columns_are_reported_and_no_output_is_written(
    spark, small_tables, tmp_path, query, absent
):
    columns_to_drop = {
        "sales_raw": ["order_id", "region", "discount"],
        "telco_churn": ["contract", "churn"],
    }
    for name, columns in columns_to_drop.items():
        pq.write_table(
            pq.read_table(table_path(small_tables, name)).drop_columns(columns),
            table_path(tmp_path, name),
        )
    output_glob = f"{ensure_shared_dir(spark)}/millrace-*"
    paths_before = list_matching_paths(spark, output_glob)
    with pytest.raises(MissingColumnsError, match=f"columns: {absent}$"):
        query(spark, str(tmp_path))
    assert list_matching_paths(spark, output_glob) == paths_before
