"""Queries over the ``forecast_replies`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.forecasts import combining
from millrace.sources.tables import read_table
from millrace.workspace import make_output_path


def forecast_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly forecasts for every valid lookup as Parquet and CSV, and return them."""
    responses = read_table(spark, data_dir, "forecast_replies")
    return combining.run_forecast_collection(
        responses, make_output_path(spark, "forecasts")
    )


def forecast_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing or invalid responses for each rejected lookup, by service and field."""
    return combining.get_lookup_errors(
        combining.validate_lookups(read_table(spark, data_dir, "forecast_replies"))
    )
