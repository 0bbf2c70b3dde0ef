"""Queries over the ``user_pages`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.users import feed
from millrace.plans.users.directory import merge_into_directory
from millrace.sources.tables import read_table
from millrace.workspace import make_output_path


def user_feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid users and quarantined records and pages to separate partitions, and return counts per page."""
    validated_df = feed.run_feed_validation(
        read_table(spark, data_dir, "user_pages"), make_output_path(spark, "user-feed")
    )
    return feed.page_summary(validated_df)


def user_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid records and unreadable pages with their raw JSON, so they can be fixed and resubmitted."""
    return feed.select_quarantined(_read_validated_pages(spark, data_dir))


def user_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user records that pass validation as flattened, typed rows."""
    return feed.select_valid_users(_read_validated_pages(spark, data_dir)).drop(
        "fetched_at"
    )


def user_validation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per validation error in the user records."""
    return feed.explode_record_errors(_read_validated_pages(spark, data_dir))


def user_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize validation failures by rule to help prioritize upstream fixes."""
    return feed.error_summary(_read_validated_pages(spark, data_dir))


def user_directory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all pages into the user directory and return the current row for each user."""
    return merge_into_directory(
        _read_validated_pages(spark, data_dir),
        make_output_path(spark, "user-directory"),
    )


def _read_validated_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.check_pages(read_table(spark, data_dir, "user_pages"))
