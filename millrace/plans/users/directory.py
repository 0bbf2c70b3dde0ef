"""The user directory, which holds the latest valid record for each user."""

from pyspark.sql import DataFrame

from millrace.plans.users.feed import select_valid_users
from millrace.sources.keyed_tables import KeyedTable

_COLUMNS = (
    "user_id",
    "page_id",
    "fetched_at",
    "username",
    "email",
    "age",
    "is_active",
    "country",
    "tier",
    "score",
)
_RECENCY_COLUMNS = ("fetched_at", "page_id", "record_index")


def merge_into_directory(validated_records: DataFrame, location: str) -> DataFrame:
    """Upsert valid user records into the stored directory and return its updated contents."""
    directory = KeyedTable(
        validated_records.sparkSession, location, ["user_id"], _RECENCY_COLUMNS
    )
    directory.merge(
        select_valid_users(validated_records).select(*_COLUMNS, "record_index")
    )
    return directory.current().select(*_COLUMNS)
