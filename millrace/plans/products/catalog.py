"""The product catalog, holding each item's latest valid record. Failed or invalid fetches never delete a product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.ranking import latest_per_key
from millrace.plans.products.loading import select_valid_products
from millrace.sources.keyed_tables import KeyedTable

_KEY = ("item_id",)
_RECENCY_COLUMNS = ("requested_at", "request_id")


def open_catalog(spark: SparkSession, location: str) -> KeyedTable:
    """Open the catalog table stored at ``location``."""
    return KeyedTable(spark, location, _KEY, _RECENCY_COLUMNS)


def catalog_changes(validated: DataFrame) -> DataFrame:
    """Select the rows to upsert into the catalog from the output of ``fetch_and_validate``."""
    return select_valid_products(
        validated, "item_id", "request_id", "requested_at"
    ).drop("id")


def merge_into_catalog(validated: DataFrame, location: str) -> DataFrame:
    """Upsert valid products into the stored catalog and return the updated catalog."""
    catalog = open_catalog(validated.sparkSession, location)
    catalog.merge(catalog_changes(validated))
    return catalog.current()


def current_categories(validated: DataFrame) -> DataFrame:
    """Return each item's latest category, pruning columns first to avoid shuffling long product names."""
    versions = select_valid_products(validated, *_KEY, *_RECENCY_COLUMNS).select(
        *_KEY, *_RECENCY_COLUMNS, "category"
    )
    return latest_per_key(versions, _KEY, _RECENCY_COLUMNS).drop(*_RECENCY_COLUMNS)


def catalog_summary(catalog: DataFrame) -> DataFrame:
    """Compute the product count, mean price and latest request time per category."""
    return catalog.groupBy("category").agg(
        F.count("*").alias("products"),
        F.avg("price").alias("mean_price"),
        F.max("requested_at").alias("last_requested_at"),
    )
