"""Parse raw subscriber strings into typed columns and a 0/1 churn label."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import binary_label, normalize, null_if_missing, strip
from millrace.operators.coercion import (
    nullify_missing_tokens,
    coerce_numbers,
    with_inferred_types,
)
from millrace.operators.joins import with_group_aggregates
from millrace.operators.table_rules import require_columns
from millrace.sources.csv_files import read_csv_text
from millrace.workspace import measure

KEY = "customer_id"
REQUIRED_COLUMNS = ("churn", "contract", "monthly_charges")
NUMERIC_COLUMNS = (
    "senior",
    "tenure_months",
    "support_calls",
    "monthly_charges",
    "total_charges",
)
TEXT_COLUMNS = ("gender", "contract", "payment_method", "internet_service", "churn")

# Accepted names for the ID column, in lower case.
_KEY_ALIASES = ("customerid", "customer_id")


def read_subscriber_files(spark: SparkSession, location: str) -> DataFrame:
    """Read subscriber CSVs with headers into string columns, renaming any ID column alias to ``customer_id``."""
    raw = read_csv_text(spark, location)
    return raw.toDF(
        *(KEY if name.lower() in _KEY_ALIASES else name for name in raw.columns)
    )


def attribute_columns(subscribers: DataFrame) -> list[str]:
    """Return all column names except the ID column."""
    return [name for name in subscribers.columns if name != KEY]


def cast_subscribers(raw: DataFrame, numeric: Sequence[str] | None = None) -> DataFrame:
    """Set missing-value tokens to null, trim contract and churn, cast numeric columns and add the 0/1 ``label``.

    By default, known columns use declared types so that one malformed value cannot make a numeric column categorical.
    The types of any other columns are inferred from all rows. If ``numeric`` is given, only those columns are cast to
    numbers and inference is skipped, so streaming input is also supported.
    """
    attributes = attribute_columns(require_columns(raw, REQUIRED_COLUMNS))
    if numeric is None:
        numeric = [name for name in attributes if name in NUMERIC_COLUMNS]
        raw = with_inferred_types(
            raw,
            [name for name in attributes if name not in NUMERIC_COLUMNS + TEXT_COLUMNS],
        )
    typed = coerce_numbers(raw, numeric).withColumn(
        "label", binary_label(F.col("churn").cast("string"))
    )
    trimmed_columns = {
        name: strip(F.col(name).cast("string")) for name in ("contract", "churn")
    }
    return nullify_missing_tokens(typed, attributes).withColumns(trimmed_columns)


def filter_labelled(subscribers: DataFrame) -> DataFrame:
    """Return the subscribers with a non-null label."""
    return subscribers.filter(F.col("label").isNotNull())


def audit_labels(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per raw table and normalised churn value, adding the label and whether the table is fully labelled."""
    churn_dfs = (
        raw.select(F.lit(name).alias("table_name"), "churn")
        for name, raw in tables.items()
    )
    churn_text = normalize(null_if_missing(F.col("churn").cast("string"))).alias(
        "churn_text"
    )
    counts = (
        reduce(DataFrame.union, churn_dfs)
        .groupBy("table_name", churn_text)
        .agg(F.count("*").alias("subscribers"))
    )
    audit = counts.select(
        "table_name",
        "churn_text",
        binary_label(F.col("churn_text")).alias("label"),
        "subscribers",
    )
    all_labelled = F.bool_and(F.col("label").isNotNull())
    return with_group_aggregates(
        measure(audit), ["table_name"], table_trainable=all_labelled
    ).frame
