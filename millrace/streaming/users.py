"""Streaming validation of user pages."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millrace.operators.reshape import dataframe_from_rows
from millrace.operators.validation import Record
from millrace.plans.users.feed import (
    USER_SCHEMA,
    check_pages,
    select_quarantined,
    routing_report,
    select_valid_users,
)
from millrace.sources.files import has_matching_paths
from millrace.sources.parquet_files import read_parquet
from millrace.sources.tables import SCHEMAS
from millrace.streaming.base import StreamingJob


class PageValidation(StreamingJob):
    """Appends each record to the ``records`` table, marked as valid or quarantined.

    A single sink commits both kinds atomically, so each page is parsed once and never partially routed. Read them with
    ``valid`` and ``quarantine``, which use the sink's metadata log: a partition directory may also contain uncommitted
    files from a failed batch.
    """

    def start(self, pages: DataFrame, schema: Record = USER_SCHEMA) -> StreamingQuery:
        return self._append(check_pages(pages, schema), "records", "destination")

    def checked(self) -> DataFrame:
        """Return all rows processed so far, with the output schema of ``check_pages``."""
        if not has_matching_paths(self.spark, f"{self.output}/records/destination=*"):
            return check_pages(
                dataframe_from_rows(self.spark, SCHEMAS["user_pages"], [])
            )
        return read_parquet(self.spark, f"{self.output}/records")

    def valid(self) -> DataFrame:
        """Return the valid records processed so far, each exactly once."""
        return select_valid_users(self.checked())

    def quarantine(self) -> DataFrame:
        """Return the invalid records and malformed pages processed so far, each exactly once."""
        return select_quarantined(self.checked())

    def current(self) -> DataFrame:
        """Return the destination of each record and each malformed page."""
        return routing_report(self.checked())
