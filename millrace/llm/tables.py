"""Corpus table readers and settings shared by the predefined queries and the pipeline."""

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.table_rules import require_columns
from millrace.sources.parquet_files import read_parquet
from millrace.sources.tables import table_path
from millrace.workspace import repartition_small_input

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source"),
    "benchmark": ("item_id", "text"),
    "labels": ("doc_id", "toxic"),
    "conversations": ("conv_id", "turn", "role", "text"),
}

# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a table, raising an error if a required column is missing."""
    return require_columns(
        read_parquet(spark, table_path(data_dir, table_name)),
        REQUIRED_COLUMNS[table_name],
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning across all cores if it consists of a few small files."""
    return repartition_small_input(read_corpus_table(spark, data_dir, "documents"))
