"""Verify that streaming jobs match their batch results regardless of arrival order or micro-batch replay."""

import random
import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from millrace.errors import InputError
from millrace.ml.models import ForestSettings
from millrace.plans.churn.model import score_subscribers, train_churn_model
from millrace.plans.churn.subscribers import filter_labelled, cast_subscribers
from millrace.plans.logs.sql import BUSIEST_KEYS
from millrace.plans.sales.sql import DAILY_SALES_REPORT
from millrace.sources.snapshots import Snapshots
from millrace.sources.tables import SCHEMAS, read_table, table_path
from millrace.streaming import sql
from millrace.streaming.base import read_file_stream
from millrace.streaming.churn import ChurnScoring
from millrace.streaming.events import DailyEvents
from millrace.streaming.logs import BusiestKeys, StatusCounts
from millrace.streaming.products import CatalogLoad
from millrace.streaming.sales import FeedCleaning, ReportRefresh
from millrace.streaming.users import PageValidation
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    run_actions_concurrently,
)

JOBS = {
    StatusCounts: ("web_logs", sql.STATUS_COUNTS),
    BusiestKeys: ("web_logs", BUSIEST_KEYS),
    DailyEvents: ("shop_events", sql.DAILY_EVENTS),
    ReportRefresh: ("sales_raw", DAILY_SALES_REPORT),
    PageValidation: ("user_pages", sql.RECORD_ROUTING),
    CatalogLoad: ("product_requests", sql.CATALOG_SUMMARY),
}


def run_with_a_crash(job, data_dir, table, first_start=(), restart=()):
    """Stream randomly ordered rows in three batches, simulating a crash between the second batch's write and commit."""
    rows = pq.read_table(table_path(data_dir, table))
    indices = random.Random(10).sample(range(len(rows)), len(rows))
    input_dir = Path(job.output, "inbox")
    input_dir.mkdir(parents=True)

    def run_batches(batch_ids, start_args):
        for batch_id in batch_ids:
            pq.write_table(
                rows.take(indices[batch_id::3]), input_dir / f"{batch_id}.parquet"
            )
        job.start(
            read_file_stream(
                job.spark, str(input_dir), SCHEMAS[table], files_per_batch=1
            ),
            *start_args,
        ).awaitTermination()

    run_batches([0, 1], first_start)
    for name in ("1", ".1.crc"):
        Path(job.output, "checkpoint", "commits", name).unlink()
    run_batches([2], restart)
    return job.current()


@pytest.fixture(scope="module")
def results(spark, small_tables, tmp_path_factory):
    jobs = {job: job(spark, str(tmp_path_factory.mktemp(job.__name__))) for job in JOBS}
    return run_actions_concurrently(
        {
            job: partial(run_with_a_crash, jobs[job], small_tables, JOBS[job][0])
            for job in JOBS
        }
    )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_restarted_job_matches_batch_result(results, small_tables, job):
    assert_matches_sql(results[job].result(), small_tables, JOBS[job][1])


@pytest.mark.usefixtures("either_plan")
def test_cleaning_resumes_with_saved_rules(spark, small_tables, tmp_path):
    history_df = read_table(spark, small_tables, "sales_raw")
    job = FeedCleaning(spark, str(tmp_path))
    cleaned_df = run_with_a_crash(
        job, small_tables, "sales_feed", [history_df], [history_df.limit(1)]
    )
    assert_matches_sql(cleaned_df, small_tables, sql.CLEANED_DELIVERIES)


def test_scoring_resumes_with_saved_model(spark, small_tables, tmp_path):
    train_df = filter_labelled(
        cast_subscribers(read_table(spark, small_tables, "telco_churn"))
    )
    model = train_churn_model(train_df, ForestSettings(trees=5))
    job = ChurnScoring(spark, str(tmp_path))
    scores_df = run_with_a_crash(
        job, small_tables, "telco_recent", [lambda: model], [pytest.fail]
    )
    assert_rows_equal(
        scores_df,
        collect_rows(
            score_subscribers(read_table(spark, small_tables, "telco_recent"), model)
        ),
    )


def test_uncommitted_batch_files_do_not_duplicate_records(
    spark, small_tables, tmp_path
):
    job = PageValidation(spark, str(tmp_path))
    query = job.start(
        read_file_stream(
            spark, table_path(small_tables, "user_pages"), SCHEMAS["user_pages"]
        )
    )
    query.awaitTermination()
    assert "Exchange" not in query._jsq.explainInternal(False)
    counts_before = job.valid().count(), job.quarantine().count()
    for file in list(tmp_path.glob("records/destination=*/part-*")):
        shutil.copy(file, file.with_name("part-of-a-crashed-batch.parquet"))
    assert (
        min(counts_before) > 0
        and (job.valid().count(), job.quarantine().count()) == counts_before
    )


def test_top_keys_are_ranked_by_total_count_across_batches(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for batch_id in range(3):
        paths = [f"/{batch_id}-{i}" for i in range(5)] * 3 + ["/steady"] * 2
        lines = [
            "ip,logged_at,path,status,user_agent",
            *(f",,{path},," for path in paths),
        ]
        (tmp_path / "inbox" / f"{batch_id}.csv").write_text("\n".join(lines))
    job = BusiestKeys(spark, str(tmp_path))
    job.start(
        read_file_stream(
            spark, f"{tmp_path}/inbox", SCHEMAS["web_logs"], "csv", files_per_batch=1
        )
    ).awaitTermination()
    expected = [("ip", 1, "", 51), ("path", 1, "/steady", 6), ("path", 2, "/0-0", 3)]
    assert_rows_equal(job.current().filter("place <= 2"), expected)


def test_rejected_refresh_does_not_stop_running_job(spark, tmp_path):
    def append_order_line(price):
        line_df = spark.createDataFrame(
            [("o", None, None, None, "2", price, None)], SCHEMAS["sales_raw"]
        )
        line_df.coalesce(1).write.parquet(f"{tmp_path}/inbox", "append")

    append_order_line(price=None)
    job = ReportRefresh(spark, str(tmp_path), every="100 milliseconds")
    query = job.start(
        read_file_stream(spark, f"{tmp_path}/inbox", SCHEMAS["sales_raw"])
    )
    try:
        query.processAllAvailable()
        assert collect_rows(job.current()) == [("refused", "bad_rows", None, 1)]
        append_order_line(price="5")
        query.processAllAvailable()
    finally:
        query.stop()
    assert ("kpi", "total_sales", None, 20) in collect_rows(job.current())
    assert Snapshots(spark, f"{tmp_path}/reports").names() == ["0000000001"]


def test_missing_input_dir_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="not found"):
        read_file_stream(spark, f"{tmp_path}/absent", SCHEMAS["web_logs"])
