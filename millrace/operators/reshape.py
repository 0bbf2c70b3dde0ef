"""Helpers for reshaping and constructing DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def unpivot_columns(
    frame: DataFrame,
    columns: Mapping[str, Column],
    variable_col: str,
    value_col: str,
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` to long format, so that one grouped aggregation covers them all in a single scan."""
    stack_args = [
        arg
        for label, expression in columns.items()
        for arg in (F.lit(label), expression)
    ]
    return frame.select(
        *id_cols,
        F.stack(F.lit(len(columns)), *stack_args).alias(variable_col, value_col),
    )


def pad_missing_groups(frame: DataFrame, key: str, labels: Iterable[Any]) -> DataFrame:
    """Append a null-filled placeholder row per label, so that downstream aggregations include empty groups."""
    placeholders = frame.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(labels))).alias(key)
    )
    return frame.unionByName(placeholders, allowMissingColumns=True)


def with_columns_no_pushdown(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns and block predicate pushdown, so that downstream filters do not recompute them.

    Catalyst pushes a filter through a projection by inlining the projected expression at every reference.
    It cannot do so through a generator, so the columns are wrapped in one that yields exactly one row per input row.
    """
    return frame.withColumns(columns).select(
        *(
            frame[index]
            for index, name in enumerate(frame.columns)
            if name not in columns
        ),
        F.inline(F.array(F.struct(*columns))),
    )


def dataframe_from_rows(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def single_row_dataframe(
    spark: SparkSession, schema: str, values: Mapping[str, Any]
) -> DataFrame:
    """Create a single-row DataFrame, such as a job summary. Columns missing from ``values`` are null."""
    return dataframe_from_rows(
        spark, schema, [[values.get(name) for name in StructType.fromDDL(schema).names]]
    )
