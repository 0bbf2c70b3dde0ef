"""Read and write spreadsheet-style UTF-8 CSV with a header, doubled quotes and an optional byte-order mark (BOM)."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import DataType, DoubleType, LongType, StructType

from millrace.errors import InputError
from millrace.functions.csv_text import BYTE_ORDER_MARK
from millrace.functions.names import column
from millrace.functions.numeric import parse_integer, parse_number
from millrace.functions.text import MISSING_TOKENS
from millrace.operators.coercion import with_inferred_types
from millrace.operators.table_rules import require_columns
from millrace.sources.files import (
    require_existing_path,
    reading,
    require_overwritable_path,
)

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to the NUL character, which the reader would then strip from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Session config key for whether fields may contain line breaks ("true" or "false"). Spark can split a file across
# tasks only if none do. If unset, batch jobs detect this automatically and streams allow multiline fields.
QUOTED_LINE_BREAKS = "spark.millrace.csv.quotedLineBreaks"

# Match a line that is guaranteed to be a complete record. Exclude blank lines, which Spark skips only in split files.
_COMPLETE_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_COMPLETE_RECORD_PATTERN = (
    rf"\A(?!\s++\z){_COMPLETE_FIELD_PATTERN}(?:,{_COMPLETE_FIELD_PATTERN})*+\z"
)


def reader_options(spark: SparkSession) -> dict[str, str | bool]:
    """Return CSV options for batch and streaming readers. A header that does not match the schema fails the read."""
    return {
        **_DIALECT,
        "multiLine": spark.conf.get(QUOTED_LINE_BREAKS, "true"),
        "enforceSchema": False,
    }


def read_csv_text(
    spark: SparkSession, location: str, required: Iterable[str] = ()
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, as string columns. Empty fields become null.

    Large files are split across tasks unless a parallel scan finds a line with an unclosed quote.
    """
    with reading():
        df = spark.read.options(**reader_options(spark)).csv(
            require_existing_path(spark, location)
        )
        if spark.conf.get(QUOTED_LINE_BREAKS, None) is None and _can_split_by_line(
            df, spark.read.text(location)
        ):
            df = spark.read.options(**reader_options(spark)).csv(
                location, df.schema, multiLine=False
            )
    if not df.columns:
        raise InputError(f"input has no header: {location}")
    if any("\N{REPLACEMENT CHARACTER}" in name for name in df.columns):
        raise InputError(f"input is not UTF-8 text: {location}")
    return require_columns(df, required)


def read_csv_typed(
    spark: SparkSession, location: str, schema: str, required: Iterable[str] = ()
) -> DataFrame:
    """Read CSV and cast columns to their types in ``schema``, matching by name. Invalid values become null."""
    df = read_csv_text(spark, location, required)
    fields_to_cast = (
        field for field in StructType.fromDDL(schema) if field.name in df.columns
    )
    return df.withColumns(
        {
            field.name: _cast_text(column(field.name), field.dataType)
            for field in fields_to_cast
        }
    )


def read_csv_inferred(
    spark: SparkSession,
    location: str,
    required: Iterable[str] = (),
    as_text: Sequence[str] = (),
    tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read CSV with ``tokens`` as null and types inferred from all rows. Columns in ``as_text`` are left untouched."""
    df = read_csv_text(spark, location, required)
    return with_inferred_types(
        df, [name for name in df.columns if name not in as_text], tokens
    )


def write_csv(frame: DataFrame, location: str, byte_order_mark: bool = True) -> None:
    """Overwrite a directory with CSV files, each with a header and, by default, a BOM so spreadsheets detect UTF-8."""
    if byte_order_mark:
        frame = frame.toDF(BYTE_ORDER_MARK + frame.columns[0], *frame.columns[1:])
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    writer = frame.write.mode("overwrite").options(
        **_DIALECT, **whitespace_options, lineSep="\n"
    )
    writer.csv(require_overwritable_path(frame.sparkSession, location))


def read_written_csv(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Read the output of ``write_csv``. CSV cannot distinguish null from empty strings, so both are read as empty."""
    return (
        spark.read.schema(schema)
        .options(**_DIALECT, multiLine=True, lineSep="\n")
        .csv(location)
        .fillna("")
    )


def _can_split_by_line(multiline_df: DataFrame, lines_df: DataFrame) -> bool:
    if lines_df.rdd.getNumPartitions() <= multiline_df.rdd.getNumPartitions():
        return False
    line = lines_df["value"]
    is_unquoted_record = line.contains(",") & ~line.contains('"')
    return (
        lines_df.filter(
            ~is_unquoted_record & ~line.rlike(_COMPLETE_RECORD_PATTERN)
        ).count()
        == 0
    )


def _cast_text(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, DoubleType):
        return parse_number(text)
    return (
        parse_integer(text)
        if isinstance(data_type, LongType)
        else text.try_cast(data_type)
    )
