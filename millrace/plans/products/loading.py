"""Product ETL: fetch, validate, normalize and write products, then verify the row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.collection.fetching import Fetcher, FetchPolicy, fetch
from millrace.collection.recorded import replay_recorded
from millrace.functions.json_values import parse_json
from millrace.functions.text import normalize
from millrace.operators.reshape import dataframe_from_rows
from millrace.operators.validation import (
    Record,
    greater_than,
    format_errors,
    integer,
    number,
    string,
    validate,
)
from millrace.sources.csv_files import read_written_csv, write_csv
from millrace.sources.parquet_files import write_parquet, write_verified
from millrace.workspace import run_concurrently

PRODUCT_SCHEMA = Record(
    {
        "id": integer(),
        "name": string(),
        "category": string(),
        "price": number(greater_than(0)),
    },
    name="body",
).with_rewrite("category", normalize)

# Wait for slow responses and accept any body. A malformed body is a data quality error, so retrying would not help.
LOAD_POLICY = FetchPolicy(timeout_ms=None, require_json=False, max_in_flight=5)

_SUMMARY_SCHEMA = (
    "requested bigint, collected bigint, extract_failed bigint, valid_count bigint, invalid_count bigint,"
    " saved_count bigint, roundtrip_count bigint"
)


def fetch_and_validate(
    requests: DataFrame,
    fetcher: Fetcher = replay_recorded,
    policy: FetchPolicy = LOAD_POLICY,
) -> DataFrame:
    """Fetch and validate the requested products, returning one row per request.

    ``status`` is 'valid' with a ``product``, 'invalid' with ``raw_body`` and ``errors``, or 'failed' with the
    fetcher's last error message in ``fetch_error``.
    """
    fetched = fetch(requests, "item_id", fetcher, policy)
    validated = validate(
        fetched,
        parse_json(requests.sparkSession, F.col("body")),
        PRODUCT_SCHEMA,
        value="product",
    )
    status = (
        F.when(~F.col("ok"), "failed")
        .when(F.size("errors") > 0, "invalid")
        .otherwise("valid")
    )
    return validated.select(
        *(name for name in requests.columns if name != "replies"),
        status.alias("status"),
        F.when(status == "valid", F.col("product")).alias("product"),
        F.when(status == "invalid", F.col("body")).alias("raw_body"),
        F.when(status == "invalid", F.col("errors")).alias("errors"),
        F.col("reason").alias("fetch_error"),
    )


def write_by_status(validated: DataFrame, location: str) -> DataFrame:
    """Write the valid, invalid and failed records of a single fetch to Parquet, partitioned by ``status``."""
    return write_parquet(validated, location, "status")


def select_valid_products(validated: DataFrame, *request_columns: str) -> DataFrame:
    """Select ``request_columns`` followed by the typed, normalized fields of each valid product."""
    return validated.filter(F.col("status") == "valid").select(
        *request_columns, "product.*"
    )


def quarantine(validated: DataFrame) -> DataFrame:
    """Return invalid records with their raw body and all validation errors, e.g. 'name:type,price:range'."""
    return validated.filter(F.col("status") == "invalid").select(
        "request_id",
        "item_id",
        "raw_body",
        format_errors(F.col("errors")).alias("errors"),
        F.size("errors").alias("error_count"),
    )


def export_csv(products: DataFrame, location: str) -> DataFrame:
    """Overwrite ``location`` with spreadsheet-friendly CSV files and read them back."""
    write_csv(products, location)
    return read_written_csv(products.sparkSession, location, products.schema)


def run_product_load(
    requests: DataFrame,
    output_dir: str,
    fetcher: Fetcher = replay_recorded,
    policy: FetchPolicy = LOAD_POLICY,
) -> DataFrame:
    """Load the requested products into ``output_dir`` and return a one-row summary of the counts at each stage.

    ``fetched`` holds all requests, partitioned by status; ``products_csv`` and ``products`` (Parquet) hold the valid
    products.
    """
    validated = write_by_status(
        fetch_and_validate(requests, fetcher, policy), f"{output_dir}/fetched"
    )
    products = select_valid_products(validated)
    count_exprs = (
        F.count_if(F.col("status") == status)
        for status in ("valid", "invalid", "failed")
    )
    n_valid, n_invalid, n_failed = validated.agg(*count_exprs).first()
    _, roundtrip_counts = run_concurrently(
        requests.sparkSession,
        lambda: write_csv(products, f"{output_dir}/products_csv"),
        lambda: write_verified(products, f"{output_dir}/products", n_valid),
    )
    summary = (
        n_valid + n_invalid + n_failed,
        n_valid + n_invalid,
        n_failed,
        n_valid,
        n_invalid,
        *roundtrip_counts,
    )
    return dataframe_from_rows(requests.sparkSession, _SUMMARY_SCHEMA, [summary])
