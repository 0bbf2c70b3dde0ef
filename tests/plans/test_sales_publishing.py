from datetime import date, datetime
from itertools import islice

import pytest
from pyspark.sql import functions as F

from millrace.errors import InputError, MissingColumnsError, RefusedError
from millrace.plans.sales.deliveries import OrderStore
from millrace.plans.sales.publishing import (
    ReportHistory,
    publish_report,
    run_report_loop,
)
from millrace.sources.snapshots import Snapshots
from millrace.sources.tables import SCHEMAS, read_table
from tests.support import assert_rows_equal, collect_rows

OCTOBER = datetime(2025, 10, 31, 23, 59)
NOVEMBER = datetime(2025, 11, 1)


def line(order_id, price, quantity="1"):
    return order_id, None, None, "Tea", quantity, price, None


@pytest.fixture
def history(spark):
    rows = [
        line("kept", "10"),
        line("kept", "10"),
        line("resent", "11"),
        line("resent", "12"),
        line(None, "13"),
    ]
    return spark.createDataFrame(rows, SCHEMAS["sales_raw"])


@pytest.fixture
def feed(spark):
    """Delivery 1 arrives after 2 and supersedes it; 3 is valid through October but rejected once complete."""
    rows = [
        (2, OCTOBER, *line("resent", "14")),
        (2, OCTOBER, *line(None, "15")),
        (1, NOVEMBER, *line("resent", "16")),
        (1, NOVEMBER, *line("resent", "16")),
        (3, OCTOBER, *line("kept", "17")),
        (3, NOVEMBER, *line("other", "18", quantity="?")),
    ]
    return spark.createDataFrame(
        [(line_id, *row) for line_id, row in enumerate(rows)], SCHEMAS["sales_feed"]
    )


@pytest.fixture
def subscribers(spark, small_tables):
    return read_table(spark, small_tables, "telco_churn")


@pytest.mark.parametrize(
    "loads", [[[1, 2, 3]], [[1, 3], [2], [2, 3]], [[2, 3], [1], [1]]], ids=str
)
def test_delivery_merge_is_idempotent_and_order_independent(
    spark, history, feed, tmp_path, loads
):
    store = OrderStore(spark, str(tmp_path))
    for delivery_ids in loads:
        merged_df = store.merge(
            history, feed.filter(F.col("delivery_id").isin(delivery_ids))
        )
    expected = [
        ("10", None),
        ("10", None),
        ("13", None),
        ("15", 2),
        ("16", 1),
        ("16", 1),
    ]
    assert_rows_equal(merged_df.select("unit_price", "delivery_id"), expected)
    assert_rows_equal(store.quarantine().select("unit_price"), [("17",), ("18",)])


def test_report_loop_retains_snapshots_and_continues_after_failures(
    spark, history, subscribers, tmp_path
):
    inputs = iter([OSError(), history, history.replace("1", "?"), history.limit(1)])

    def read_inputs():
        if isinstance(df_or_error := next(inputs), OSError):
            raise df_or_error
        return df_or_error, subscribers

    first, error, last = islice(
        run_report_loop(read_inputs, str(tmp_path), every_seconds=0), 3
    )
    assert isinstance(error, RefusedError)
    for table_name in ("figures", "churn_charges"):
        assert Snapshots(spark, f"{tmp_path}/{table_name}").names() == [
            first.run,
            last.run,
        ]
    assert [
        report.figures.filter("item = 'total_sales'").first().figure
        for report in (first, last)
    ] == [56, 10]
    assert not last.churn_charges.isEmpty()


def test_invalid_input_publishes_no_output(spark, history, subscribers, tmp_path):
    with pytest.raises(MissingColumnsError, match="discount, order_id"):
        publish_report(history.drop("order_id", "discount"), subscribers, str(tmp_path))
    with pytest.raises(InputError, match="not found"):
        next(
            run_report_loop(
                lambda: (read_table(spark, str(tmp_path), "sales_raw"), subscribers),
                str(tmp_path),
            )
        )
    assert not list(tmp_path.iterdir())


def test_backfill_runs_only_missing_months(history, feed, tmp_path):
    reports = ReportHistory(history, feed, str(tmp_path))
    reports.run([date(2025, 10, 1)])
    october_files = set((tmp_path / "2025-10-01").iterdir())
    (tmp_path / "2025-11-01").mkdir()

    totals = collect_rows(
        reports.backfill().filter("item = 'total_sales'").select("run_month", "figure")
    )
    assert sorted(totals) == [
        (date(2025, 10, 1), 13 + 14 + 15 + 17),
        (date(2025, 11, 1), 10 + 10 + 13 + 15 + 16 + 16),
    ]
    reports.run([date(2025, 11, 1)])
    assert (
        set((tmp_path / "2025-10-01").iterdir()) == october_files
        and reports.backfill().count() == 8
    )


def test_top_category_count_is_configurable(spark, small_tables, tmp_path):
    lines_df, subscribers_df = (
        read_table(spark, small_tables, name) for name in ("sales_raw", "telco_churn")
    )
    metrics_df = publish_report(
        lines_df, subscribers_df, str(tmp_path), categories=2
    ).figures
    assert_rows_equal(
        metrics_df.filter("kind = 'category'").select("place"), [(1,), (2,)]
    )
