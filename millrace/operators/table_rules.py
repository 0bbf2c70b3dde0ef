"""Table-level data quality checks and null profiling."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from millrace.errors import MissingColumnsError, RefusedError
from millrace.functions.names import column
from millrace.functions.numeric import finite, total


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df`` if it has at least ``columns`` (case-sensitive); otherwise raise ``MissingColumnsError``."""
    if missing := set(columns) - set(df.columns):
        raise MissingColumnsError(missing)
    return df


def require_no_violations(
    df: DataFrame, violations: Mapping[str, Column], weight: Column | None = None
) -> None:
    """Raise ``RefusedError``, with a row count per violation, if any row matches a condition in ``violations``."""
    weight = F.lit(1) if weight is None else weight
    conditions = [reduce(operator.or_, violations.values()), *violations.values()]
    invalid_count, *violation_counts = df.agg(
        *(total(F.when(condition, weight)) for condition in conditions)
    ).first()
    if invalid_count:
        raise RefusedError(dict(zip(violations, violation_counts)), invalid_count)


def null_profile(df: DataFrame) -> DataFrame:
    """Return each column's position, type and counts of missing and non-missing values, in a single scan."""
    counts = df.agg(
        F.count("*").alias("rows"),
        F.array(*(F.count(_non_finite_to_null(field)) for field in df.schema)).alias(
            "present"
        ),
    )
    index = F.col("index")
    return counts.select(
        "rows", F.posexplode("present").alias("index", "present_count")
    ).select(
        F.lit(df.columns)[index].alias("column_name"),
        (index + 1).alias("place"),
        F.lit([type_name for _, type_name in df.dtypes])[index].alias("column_type"),
        (F.col("rows") - F.col("present_count")).alias("null_count"),
        "present_count",
    )


def null_cells(df: DataFrame) -> Column:
    """Return an aggregate expression that counts missing values across all columns of ``df``."""
    return F.count("*") * len(df.columns) - sum(
        F.count(_non_finite_to_null(field)) for field in df.schema
    )


def _non_finite_to_null(field: StructField) -> Column:
    """Return the field's column with NaN and infinite values replaced by null."""
    return (
        finite(column(field.name))
        if isinstance(field.dataType, DoubleType | FloatType)
        else column(field.name)
    )
