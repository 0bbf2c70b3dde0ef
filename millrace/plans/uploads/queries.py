"""Queries over the ``csv_uploads`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.sales.rules import CleaningRules
from millrace.plans.uploads import loading
from millrace.plans.uploads.store import UploadedSalesStore
from millrace.sources.tables import read_table
from millrace.workspace import make_output_path


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each uploaded file for the columns required by the sales report and list any that are missing."""
    return loading.check_headers(read_table(spark, data_dir, "csv_uploads"))


def csv_upload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines from all accepted uploads as one DataFrame."""
    return loading.load_rows(read_table(spark, data_dir, "csv_uploads"))


def sales_upload_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and load the uploads using saved rules fitted on the history, and return an audit row for each file."""
    output_dir = make_output_path(spark, "uploaded-sales")
    CleaningRules.learn(read_table(spark, data_dir, "sales_raw")).save(
        f"{output_dir}/rules"
    )
    store = UploadedSalesStore(spark, output_dir)
    store.load(
        read_table(spark, data_dir, "csv_uploads"),
        CleaningRules.load(spark, f"{output_dir}/rules"),
    )
    return store.files().select(
        "upload_id",
        "accepted",
        "line_count",
        "nulls_before",
        "nulls_after",
        "total_sales",
    )
