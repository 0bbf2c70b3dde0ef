"""Read whole files as documents, such as API pages or uploaded spreadsheets, and write JSON Lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.joins import join_lookup
from millrace.operators.reshape import dataframe_from_rows
from millrace.sources.files import (
    copy_file,
    require_existing_path,
    hidden_files,
    require_overwritable_path,
)
from millrace.workspace import measure, make_output_path


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per UTF-8 file, with its ``file_name``, ``modified_at`` (UTC) and full ``text``.

    Includes files that Spark's readers skip: empty files, which get a null ``modified_at``, and files whose names start
    with '_' or '.'. ``document_id`` is a hash of the file path, so it is stable when other files are added or removed.
    """
    files_df = spark.read.text(require_existing_path(spark, location), wholetext=True)
    documents_df = files_df.select(
        _normalize_uri("_metadata.file_path"),
        "_metadata.file_modification_time",
        "value",
    )
    for skipped_df in (
        _find_empty_files(files_df, location),
        _read_hidden_files(spark, location),
    ):
        documents_df = (
            documents_df if skipped_df is None else documents_df.union(skipped_df)
        )
    file_name = F.url_decode(
        F.replace(F.substring_index("uri", "/", -1), F.lit("+"), F.lit("%2B"))
    )
    local_time = F.col("file_modification_time").cast("timestamp_ntz")
    return documents_df.select(
        F.xxhash64("uri").alias("document_id"),
        file_name.alias("file_name"),
        F.convert_timezone(None, F.lit("UTC"), local_time).alias("modified_at"),
        F.col("value").alias("text"),
    )


def _find_empty_files(files_df: DataFrame, location: str) -> DataFrame | None:
    """Find input files that are listed but produce no rows, without opening any file."""
    spark = files_df.sparkSession
    listed_df = dataframe_from_rows(
        spark, "path string", ([path] for path in files_df.inputFiles())
    ).select(_normalize_uri("path"))
    non_empty_df = (
        spark.read.format("binaryFile")
        .load(location)
        .select(_normalize_uri("_metadata.file_path"))
    )
    empty_files = measure(listed_df.join(non_empty_df, "uri", "anti"))
    return (
        empty_files.frame.select("uri", F.lit(None).cast("timestamp"), F.lit(""))
        if empty_files.rows
        else None
    )


def _read_hidden_files(spark: SparkSession, location: str) -> DataFrame | None:
    """Read hidden files by copying them to the shared directory under non-hidden names."""
    if not (hidden := hidden_files(spark, location)):
        return None
    staging_dir = make_output_path(spark, "hidden-files")
    for index, file in enumerate(hidden):
        copy_file(spark, file.uri, f"{staging_dir}/{index}")
    metadata_rows = [
        (str(index), file.uri, file.modified_ms) for index, file in enumerate(hidden)
    ]
    copies_df = spark.read.text(staging_dir, wholetext=True).select(
        F.col("_metadata.file_name").alias("copy"), "value"
    )
    joined_df = join_lookup(
        dataframe_from_rows(
            spark, "copy string, path string, modified bigint", metadata_rows
        ),
        copies_df,
        ["copy"],
    )
    return joined_df.select(
        _normalize_uri("path"),
        F.timestamp_millis("modified"),
        F.coalesce("value", F.lit("")),
    )


def _normalize_uri(path_col: str) -> Column:
    """Normalize a file URI, since listings return 'file:///' while scans return 'file:/'."""
    return F.regexp_replace(path_col, r"^([^:/]+):///", "$1:/").alias("uri")


def write_json_lines(frame: DataFrame, location: str) -> DataFrame:
    """Overwrite a directory with JSON Lines, even for empty input, and read it back. Text is not ASCII-escaped."""
    frame.write.mode("overwrite").json(
        require_overwritable_path(frame.sparkSession, location), ignoreNullFields=False
    )
    return frame.sparkSession.read.schema(frame.schema).json(location, mode="FAILFAST")
