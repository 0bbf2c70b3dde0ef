"""Build a training mix from raw documents: filter, strip boilerplate, deduplicate, decontaminate and mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of the
previous stage. Every stage except the last preserves its input columns, including extra columns with any name. Nulls,
duplicate rows and long texts are handled as documented per stage, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.decontamination import LeakSearch
from millrace.llm.frames import apply_preserving_columns
from millrace.llm.jaccard_join import JaccardJoin
from millrace.llm.line_dedup import remove_repeated_lines
from millrace.llm.mixing import cycling_weights, mix_sources
from millrace.llm.quality import drop_low_quality
from millrace.llm.tables import SOURCE_WEIGHTS, read_corpus_table
from millrace.sources.parquet_files import write_parquet
from millrace.workspace import make_output_path, repartition_small_input


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty ones. Duplicates pass or fail together."""
    return drop_low_quality(repartition_small_input(docs))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by five or more rows from all but the last. All rows and null texts are preserved."""
    stripped_df = apply_preserving_columns(
        repartition_small_input(docs), ["doc_id", "text"], remove_repeated_lines
    )
    if "n_chars" not in docs.columns:
        return stripped_df
    return stripped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate group. Identical rows and rows with no words count as duplicates."""
    return JaccardJoin().keep_one(repartition_small_input(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return LeakSearch().drop_leaks(
        repartition_small_input(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return training text chunks by ``slot`` and ``place``. Rows with no words are skipped; duplicates count once."""
    return mix_sources(docs, cycling_weights(docs, SOURCE_WEIGHTS)).with_texts(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), make_output_path(spark, name))
    return docs
