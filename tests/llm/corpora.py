"""Small synthetic corpora for testing the corpus operators."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from millrace.llm.frames import arrow_schema

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "owner",
    "spans",
    "estimate",
    "KEPT",
    "n_words",
    "n_lines",
    "leaks",
    "score",
    "node",
    "a.b",
)

_SYLLABLES = "ka lo mi ren tu sa ve nor pi dé qua el ost bri un wa".split()


def words(seed: int, count: int, syllables: Sequence[str] = _SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def make_text(seed: int, count: int, syllables: Sequence[str] = _SYLLABLES) -> str:
    return " ".join(words(seed, count, syllables))


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    pa_schema = arrow_schema(schema)
    records = [dict(zip(pa_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa_schema)).coalesce(2)


def corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows, with extra columns to test name collisions."""
    extra_fields = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES)
    padded_rows = (
        (*row, *("en", "web")[len(row) - 2 :], *CONFLICTING_COLUMN_NAMES)
        for row in rows
    )
    return table(spark, padded_rows, f"{DOCUMENT_SCHEMA}, {extra_fields}")


def make_edge_case_rows(first_id: int = 9_000) -> list[tuple]:
    """Return rows covering nulls in each column, empty, blank and very long texts, and duplicate rows and IDs."""
    return [
        (first_id, None, "en", "web"),
        (first_id + 1, "", "en", "web"),
        (first_id + 2, " \t\n\r\x0b\x0c ", "en", "web"),
        (None, make_text(901, 60), "en", "web"),
        (first_id + 3, make_text(902, 60), None, None),
        (first_id + 4, make_text(903, 60), "en", "web"),
        (first_id + 4, make_text(903, 60), "en", "web"),
        (first_id + 5, make_text(904, 60), "en", "web"),
        (first_id + 5, make_text(905, 60), "en", "web"),
        (first_id + 6, make_text(906, 170_000), "en", "web"),
        (first_id + 7, "日本語 𝒳 \x00 İ x", "en", "web"),
        (None, None, None, None),
    ]
