"""Input tables and schemas for the built-in jobs.

Each table is stored in the data directory as ``NAME.parquet``, either a single file or a directory of part files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.parquet_files import resolve_stored_schema

_ORDER_LINE_SCHEMA = (
    "order_id string, order_date string, region string, category string,"
    " quantity string, unit_price string, discount string"
)
_SUBSCRIBER_SCHEMA = (
    "customer_id string, gender string, senior string, tenure_months string, contract string, payment_method string,"
    " internet_service string, support_calls string, monthly_charges string, total_charges string, churn string"
)

SCHEMAS = {
    "web_logs": "ip string, logged_at string, path string, status string, user_agent string",
    "shop_events": "event_id bigint, event_time timestamp_ntz, item_id bigint, event_type string, amount double",
    "sales_raw": _ORDER_LINE_SCHEMA,
    "sales_feed": f"line_id bigint, delivery_id bigint, received_at timestamp_ntz, {_ORDER_LINE_SCHEMA}",
    "csv_uploads": "upload_id bigint, file_name string, csv_text string",
    "category_info": "category string, category_name string",
    "sales_wide": (
        "order_id bigint, order_date string, region string, category string, payment_method string,"
        " customer_gender string, quantity double, unit_price double, customer_age double, amount double"
    ),
    "telco_churn": _SUBSCRIBER_SCHEMA,
    "telco_recent": _SUBSCRIBER_SCHEMA,
    "user_pages": "page_id bigint, fetched_at timestamp_ntz, body string",
    "product_requests": (
        "request_id bigint, item_id bigint, requested_at timestamp_ntz,"
        " replies array<struct<http_status: int, latency_ms: int, body: string>>"
    ),
    "forecast_replies": "reply_id bigint, lookup_id bigint, api_name string, received_at timestamp_ntz, body string",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    required: Sequence[str] | None = None,
) -> DataFrame:
    """Read a table with its declared schema. Raise if a ``required`` column (default: all declared) is missing."""
    location = table_path(data_dir, table_name)
    return spark.read.schema(
        resolve_stored_schema(spark, location, SCHEMAS[table_name], required)
    ).parquet(location)
