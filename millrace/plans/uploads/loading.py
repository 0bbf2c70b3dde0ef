"""Validate the header of each uploaded file and load the accepted files into one table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import csv_text
from millrace.operators.reshape import with_columns_no_pushdown
from millrace.plans.sales.lines import LINE_COLUMNS, REQUIRED_COLUMNS
from millrace.sources.documents import read_documents
from millrace.workspace import repartition_small_input

LOADED_COLUMNS = (*LINE_COLUMNS, "memo")


def read_upload_files(spark: SparkSession, location: str) -> DataFrame:
    """Read a directory of CSV files as uploads, one row per file."""
    return read_documents(spark, location).withColumnsRenamed(
        {"document_id": "upload_id", "text": "csv_text"}
    )


def check_headers(uploads: DataFrame) -> DataFrame:
    """Return each file's column count, missing required columns and validation status."""
    return _with_header(uploads).select(
        "upload_id",
        "file_name",
        F.size("header").alias("column_count"),
        F.array_join(_missing_columns(), ", ").alias("missing_columns"),
        (F.size(_missing_columns()) == 0).alias("accepted"),
    )


def load_rows(uploads: DataFrame) -> DataFrame:
    """Parse accepted files into one row per data record, mapping fields to string columns by header name.

    A value is null if the field is empty, the record is too short, or the column is missing from the file.
    """
    positions = F.array(
        *(F.array_position("header", name).cast("int") - 1 for name in LOADED_COLUMNS)
    )
    accepted_df = (
        _with_header(repartition_small_input(uploads))
        .filter(F.size(_missing_columns()) == 0)
        .withColumn("positions", positions)
    )
    records = F.posexplode(csv_text.records(F.col("csv_text"))).alias(
        "record_no", "record"
    )
    records_df = repartition_small_input(
        accepted_df.select("upload_id", "positions", records).filter(
            F.col("record_no") > 0
        ),
        scan=uploads,
    )

    def extract_field(index: int) -> Column:
        return F.nullif(
            csv_text.unquote(F.get("fields", F.col("positions")[index])), F.lit("")
        )

    return records_df.withColumn("fields", csv_text.fields(F.col("record"))).select(
        "upload_id",
        "record_no",
        *(extract_field(index).alias(name) for index, name in enumerate(LOADED_COLUMNS))
    )


def _with_header(uploads: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(
        uploads, header=csv_text.parse_header_names(F.col("csv_text"))
    )


def _missing_columns() -> Column:
    return F.array_except(F.lit(sorted(REQUIRED_COLUMNS)), "header")
