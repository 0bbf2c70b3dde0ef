"""Queries over the ``shop_events`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.events import summaries
from millrace.plans.products.catalog import current_categories
from millrace.plans.products.loading import fetch_and_validate
from millrace.sources.tables import read_table
from millrace.workspace import repartition_small_input


def purchase_refund_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count and mean amount for purchases and for refunds."""
    return summaries.summarize_by_type(read_table(spark, data_dir, "shop_events"))


def event_summary_by_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases and refunds by the category of each item's latest valid product record."""
    products = fetch_and_validate(
        repartition_small_input(read_table(spark, data_dir, "product_requests"))
    )
    return summaries.summarize_by_category(
        read_table(spark, data_dir, "shop_events"), current_categories(products)
    )


def sql_monthly_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly count, sum and mean of purchase amounts, excluding outliers, using parameterised SQL."""
    return summaries.monthly_summary_in_sql(
        read_table(spark, data_dir, "shop_events"), "purchase"
    )
