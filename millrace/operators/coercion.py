"""Type coercion for string columns, using declared types or types inferred from a full scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from millrace.functions.names import column
from millrace.functions.numeric import finite, parse_integer, parse_number, total
from millrace.functions.temporal import parse_timestamp
from millrace.functions.text import MISSING_TOKENS, null_if_missing
from millrace.operators.reshape import unpivot_columns, pad_missing_groups

_CELL_KINDS = ("missing", "integer", "decimal", "text")
_PARSERS = {"bigint": parse_integer, "double": parse_number}


def as_number(df: DataFrame, name: str) -> Column:
    """Convert a string or numeric column to double. Unparseable and non-finite values become null."""
    return (
        parse_number(column(name))
        if _is_string_column(df, name)
        else finite(column(name).cast("double"))
    )


def coerce_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert the given columns to double using ``as_number``."""
    return df.withColumns({name: as_number(df, name) for name in columns})


def coerce_timestamps(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert the given columns to ``timestamp_ntz``. Strings that are not valid dates become null."""

    def to_timestamp(name: str) -> Column:
        return (
            parse_timestamp(column(name))
            if _is_string_column(df, name)
            else column(name).cast("timestamp_ntz")
        )

    return df.withColumns({name: to_timestamp(name) for name in columns})


def nullify_missing_tokens(
    df: DataFrame, columns: Sequence[str], tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Replace missing-value tokens with null in the given columns. Non-string columns are left unchanged."""
    return df.withColumns(
        {
            name: null_if_missing(column(name), tokens)
            for name in columns
            if _is_string_column(df, name)
        }
    )


def profile_column_types(
    df: DataFrame, columns: Sequence[str], tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Count each string column's missing, integer, decimal and text values in one scan, and infer its type.

    All rows are scanned, because a single value can rule out a type.
    """
    cell = F.col("cell")
    kind = (
        F.when(null_if_missing(cell, tokens).isNull(), "missing")
        .when(parse_integer(cell).isNotNull(), "integer")
        .when(parse_number(cell).isNotNull(), "decimal")
        .otherwise("text")
    )
    unpivoted_df = unpivot_columns(
        df, {name: column(name) for name in columns}, "column_name", "cell"
    )
    kind_counts_df = unpivoted_df.groupBy("column_name", kind.alias("kind")).count()
    profile_df = (
        pad_missing_groups(kind_counts_df, "column_name", columns)
        .groupBy("column_name")
        .agg(
            *(
                total(F.when(F.col("kind") == name, F.col("count"))).alias(
                    f"{name}_cells"
                )
                for name in _CELL_KINDS
            )
        )
    )
    inferred_type = (
        F.when(F.col("text_cells") > 0, "string")
        .when(F.col("decimal_cells") > 0, "double")
        .when(F.col("integer_cells") > 0, "bigint")
        .otherwise("string")
    )
    return profile_df.select(
        "column_name", inferred_type.alias("inferred_type"), *profile_df.columns[1:]
    )


def with_inferred_types(
    df: DataFrame, columns: Sequence[str], tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Convert each string column in ``columns`` to the narrowest type that fits. Missing-value tokens become null."""
    columns = [name for name in columns if _is_string_column(df, name)]
    if not columns:
        return df
    types = dict(
        profile_column_types(df, columns, tokens)
        .select("column_name", "inferred_type")
        .collect()
    )
    return nullify_missing_tokens(df, columns, tokens).withColumns(
        {
            name: _PARSERS[types[name]](column(name))
            for name in columns
            if types[name] in _PARSERS
        }
    )


def _is_string_column(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, StringType)
