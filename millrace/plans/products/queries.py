"""Queries over a data directory's ``product_requests`` table, using recorded responses instead of the live service."""

from pyspark.sql import DataFrame, SparkSession

from millrace.collection.fetching import fetch
from millrace.collection.recorded import replay_recorded
from millrace.collection.store import CollectionStore
from millrace.plans.products import collecting, loading
from millrace.plans.products.catalog import merge_into_catalog
from millrace.plans.products.gaps import run_gap_report
from millrace.sources.parquet_files import write_parquet
from millrace.sources.tables import read_table
from millrace.workspace import make_output_path, repartition_small_input


def keyed_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every request with a timeout and retries, and return the stored outcomes."""
    return collecting.run_collection(
        _read_requests(spark, data_dir), make_output_path(spark, "collection")
    ).outcomes


def fetch_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write requests that exhausted their retries, with their errors, as JSON dead letters and read them back."""
    fetched = fetch(_read_requests(spark, data_dir), "item_id", replay_recorded)
    return collecting.write_dead_letters(
        fetched, make_output_path(spark, "dead-letters")
    ).drop("reason")


def fetch_retry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fetches per day that succeed on the first attempt, succeed on a retry or are dead-lettered."""
    return collecting.retry_profile(
        fetch(_read_requests(spark, data_dir), "item_id", replay_recorded)
    )


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch into a collection store, replay its dead letters, and return each request's final outcome."""
    store = CollectionStore(
        spark, make_output_path(spark, "collection-store"), key="item_id"
    )
    store.collect(_read_requests(spark, data_dir), replay_recorded)
    store.replay(replay_recorded)
    return store.outcomes().select(
        "request_id", "item_id", "outcome", "attempts", "body"
    )


def product_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the product load and count the requests, fetches, valid and invalid records and stored rows."""
    return loading.run_product_load(
        _read_requests(spark, data_dir), make_output_path(spark, "product-load")
    )


def product_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the valid products to CSV and read them back."""
    products = loading.select_valid_products(
        loading.fetch_and_validate(_read_requests(spark, data_dir)), "request_id"
    )
    return loading.export_csv(products, make_output_path(spark, "product-export"))


def product_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write fetched products that fail validation to a separate quarantine output and return the stored rows."""
    invalid = loading.quarantine(
        loading.fetch_and_validate(_read_requests(spark, data_dir))
    )
    return write_parquet(invalid, make_output_path(spark, "product-quarantine"))


def product_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the requested products into the catalog and return each item's latest valid version."""
    return merge_into_catalog(
        loading.fetch_and_validate(_read_requests(spark, data_dir)),
        make_output_path(spark, "catalog"),
    )


def catalog_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report purchased or refunded items missing from the catalog, with the failure stage and reason."""
    events = read_table(spark, data_dir, "shop_events")
    return run_gap_report(
        events, _read_requests(spark, data_dir), make_output_path(spark, "catalog-gaps")
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "product_requests"))
