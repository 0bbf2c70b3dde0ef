"""Queries that run a streaming job to completion over one table in a data directory and return its output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.churn.model import train_churn_model
from millrace.plans.churn.subscribers import filter_labelled, cast_subscribers
from millrace.plans.sales.lines import REQUIRED_COLUMNS
from millrace.sources.tables import SCHEMAS, read_table, table_path
from millrace.streaming.base import read_file_stream
from millrace.streaming.churn import ChurnScoring
from millrace.streaming.events import DailyEvents
from millrace.streaming.logs import BusiestKeys, StatusCounts
from millrace.streaming.products import CatalogLoad
from millrace.streaming.sales import FeedCleaning, ReportRefresh
from millrace.streaming.users import PageValidation
from millrace.workspace import make_output_path


def stream_log_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all logs and return request counts per status, with the total and the server error rate."""
    job = StatusCounts(spark, make_output_path(spark, "status-counts"))
    job.start(_read_table_stream(spark, data_dir, "web_logs")).awaitTermination()
    return job.current()


def stream_log_top_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all logs and return the top five paths and IP addresses by request count."""
    job = BusiestKeys(spark, make_output_path(spark, "busiest-keys"))
    job.start(_read_table_stream(spark, data_dir, "web_logs")).awaitTermination()
    return job.current()


def stream_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all events and return daily counts and mean amounts for purchases and refunds."""
    job = DailyEvents(spark, make_output_path(spark, "daily-events"))
    job.start(_read_table_stream(spark, data_dir, "shop_events")).awaitTermination()
    return job.current()


def stream_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full sales history and return the result of the final report refresh."""
    job = ReportRefresh(spark, make_output_path(spark, "report-refresh"))
    job.start(
        _read_table_stream(spark, data_dir, "sales_raw", REQUIRED_COLUMNS)
    ).awaitTermination()
    return job.current()


def stream_sales_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the streamed sales feed with rules fitted on historical data and return a summary per delivery."""
    job = FeedCleaning(spark, make_output_path(spark, "feed-cleaning"))
    job.start(
        _read_table_stream(spark, data_dir, "sales_feed"),
        read_table(spark, data_dir, "sales_raw"),
    ).awaitTermination()
    return job.current()


def stream_user_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate streamed user pages and return each record's destination and error count."""
    job = PageValidation(spark, make_output_path(spark, "page-validation"))
    job.start(_read_table_stream(spark, data_dir, "user_pages")).awaitTermination()
    return job.current()


def stream_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all product requests and return the catalog summary by category."""
    job = CatalogLoad(spark, make_output_path(spark, "catalog-load"))
    job.start(
        _read_table_stream(spark, data_dir, "product_requests")
    ).awaitTermination()
    return job.current()


def stream_churn_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of recent subscribers with a saved random forest trained on historical subscribers."""
    training_df = filter_labelled(
        cast_subscribers(read_table(spark, data_dir, "telco_churn"))
    )
    job = ChurnScoring(spark, make_output_path(spark, "churn-scoring"))
    job.start(
        _read_table_stream(spark, data_dir, "telco_recent"),
        lambda: train_churn_model(training_df),
    ).awaitTermination()
    return job.current()


def _read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    required: Sequence[str] | None = None,
) -> DataFrame:
    return read_file_stream(
        spark, table_path(data_dir, table_name), SCHEMAS[table_name], required=required
    )
