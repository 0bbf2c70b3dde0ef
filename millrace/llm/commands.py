"""CLI commands for the corpus operators. Each reads Parquet and overwrites ``--output`` with Parquet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.errors import InputError
from millrace.llm.decontamination import LeakSearch
from millrace.llm.jaccard_join import JaccardJoin
from millrace.llm.language_id import LanguageModel
from millrace.llm.licenses import scan_licenses
from millrace.llm.line_dedup import remove_repeated_lines
from millrace.llm.mixing import mix_sources
from millrace.llm.preferences import format_preferences, load_encoding
from millrace.llm.quality import drop_low_quality
from millrace.llm.substring_dedup import SubstringDedup
from millrace.llm.toxicity import ToxicityModel
from millrace.operators.reshape import dataframe_from_rows
from millrace.sources.parquet_files import read_parquet, write_parquet
from millrace.workspace import repartition_small_input


def filter_quality(spark: SparkSession, documents: str, *, output: str) -> None:
    """Drop documents whose quality metrics are outliers for their language and source."""
    _write_output(drop_low_quality(_read_input(spark, documents)), output)


def dedup_lines(
    spark: SparkSession, documents: str, *, output: str, min_documents: int = 5
) -> None:
    """Deduplicate long lines shared by many documents, keeping each line in only one of them."""
    _write_output(
        remove_repeated_lines(_read_input(spark, documents), min_documents), output
    )


def dedup_documents(
    spark: SparkSession, documents: str, *, output: str, threshold: float = 0.8
) -> None:
    """Keep one document from each cluster of near-duplicates."""
    _write_output(
        JaccardJoin(threshold=threshold).keep_one(_read_input(spark, documents)), output
    )


def dedup_passages(
    spark: SparkSession, documents: str, *, output: str, window: int = 200
) -> None:
    """Remove every substring of --window bytes that occurs more than once."""
    _write_output(
        SubstringDedup(window).remove(_read_input(spark, documents)).drop("kept_bytes"),
        output,
    )


def find_leaks(
    spark: SparkSession,
    documents: str,
    *,
    benchmark: str,
    output: str,
    edit_rate: float = 0.15,
) -> None:
    """Annotate each document with the benchmark items it contains."""
    _write_output(
        LeakSearch(edit_rate).mark(
            _read_input(spark, documents), read_parquet(spark, benchmark)
        ),
        output,
    )


def find_licenses(spark: SparkSession, documents: str, *, output: str) -> None:
    """Annotate each document with the license names and notices it contains."""
    _write_output(scan_licenses(_read_input(spark, documents)), output)


def score_toxicity(
    spark: SparkSession, documents: str, *, labels: str, output: str
) -> None:
    """Train a toxicity model on the labeled documents and score all documents."""
    docs = _read_input(spark, documents)
    _write_output(
        ToxicityModel.fit(docs, read_parquet(spark, labels)).score(docs), output
    )


def identify_languages(
    spark: SparkSession, documents: str, *, examples: str, output: str
) -> None:
    """Train a language classifier on the examples and predict the language of each document."""
    _write_output(
        LanguageModel.fit(_read_input(spark, examples)).predict(
            _read_input(spark, documents)
        ),
        output,
    )


def mix(
    spark: SparkSession,
    documents: str,
    *,
    output: str,
    weight: Sequence[str] = (),
    share: float = 1.0,
) -> None:
    """Write a weighted training data mixture. Pass --weight SOURCE=NUMBER for each source to include."""
    try:
        weights = [
            (source, float(value))
            for source, value in (pair.rsplit("=", 1) for pair in weight)
        ]
    except ValueError as error:
        raise InputError(
            f"expected weights as SOURCE=NUMBER, not {list(weight)}"
        ) from error
    docs = read_parquet(spark, documents)
    _write_output(
        mix_sources(
            docs,
            dataframe_from_rows(spark, "source string, weight double", weights),
            share,
        ).with_texts(docs),
        output,
    )


def format_pairs(
    spark: SparkSession,
    chosen: str,
    rejected: str,
    *,
    output: str,
    vocabulary: str | None = None,
) -> None:
    """Convert chosen and rejected conversations into tokenized, masked preference examples."""
    input_dfs = (read_parquet(spark, path) for path in (chosen, rejected))
    _write_output(format_preferences(*input_dfs, load_encoding(vocabulary)), output)


COMMANDS = (
    filter_quality,
    dedup_lines,
    dedup_documents,
    dedup_passages,
    find_leaks,
    find_licenses,
    score_toxicity,
    identify_languages,
    mix,
    format_pairs,
)


def _read_input(spark: SparkSession, path: str) -> DataFrame:
    return repartition_small_input(read_parquet(spark, path))


def _write_output(df: DataFrame, output: str) -> None:
    print(f"{write_parquet(df, output).count()} rows written to {output}")
