"""Helpers for running block-wise NumPy code on a DataFrame's text column while preserving its other columns."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.functions.names import column
from millrace.llm.arrays import slices_by_weight
from millrace.operators.table_rules import require_columns

# Bytes of text processed at a time, so working arrays stay small and in cache. A single longer text is not split.
BLOCK_BYTES = 1 << 20

Columns = Mapping[str, Any]


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced by the Unicode replacement character."""
    return F.make_valid_utf8(F.col("text").cast("string"))


def document_id() -> Column:
    return F.col("doc_id").cast("bigint")


def row_key() -> Column:
    """Return a key that identifies a row across scans, even if its id is null or shared with a different text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return F.struct(
        F.coalesce(document_id(), F.xxhash64(text)).alias("id"),
        F.hash(text).alias("checksum"),
    )


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def iter_blocks(
    columns: Sequence[pa.Array], block_bytes: int = BLOCK_BYTES
) -> Iterator[list[pa.Array]]:
    """Split columns into blocks of rows, sized by the first column, which holds the texts or their sizes."""
    sizes = (
        columns[0]
        if pa.types.is_integer(columns[0].type)
        else pc.binary_length(columns[0])
    )
    for row_slice in slices_by_weight(pc.fill_null(sizes, 0).to_numpy(), block_bytes):
        yield [values[row_slice] for values in columns]


def annotate(
    df: DataFrame,
    compute_columns: Callable[..., Columns],
    schema: str,
    *inputs: Column,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_columns`` to blocks of ``inputs`` (``text`` by default).

    Only the inputs are serialized to Python. Existing columns with the same names as the new ones are replaced.
    """
    inputs = inputs or (valid_utf8_text(),)
    output_schema = arrow_schema(schema)

    @F.arrow_udf(StructType.fromDDL(schema))
    def annotate_udf(*columns: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(compute_columns(*block), output_schema)
            for block in iter_blocks(columns, block_bytes)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    passthrough_columns = [
        column(name) for name in df.columns if name.lower() not in output_schema.names
    ]
    # Wrap the UDF in a generator so it is evaluated once, however many downstream filters and columns use its fields.
    return df.select(*passthrough_columns, F.inline(F.array(annotate_udf(*inputs))))


def document_frequencies(
    docs: DataFrame,
    extract_features: Callable[[pa.Array], np.ndarray],
    num_features: int,
) -> np.ndarray:
    """Return the document frequency of each of ``num_features`` features, followed by the total document count.

    ``extract_features`` returns the features of a block, deduplicated per text. Each task emits one set of partial counts.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_features + 1, np.int64)
        for batch in batches:
            counts[num_features] += batch.num_rows
            for (texts,) in iter_blocks(batch.columns):
                counts += np.bincount(
                    extract_features(texts), minlength=num_features + 1
                )
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "documents": counts[counts > 0]}
        )

    partial_counts = docs.select(valid_utf8_text().alias("text")).mapInArrow(
        count_partition, "feature bigint, documents bigint"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    counts = np.zeros(num_features + 1, np.int64)
    counts[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    return counts


def inverse_document_frequencies(
    docs: DataFrame,
    extract_features: Callable[[pa.Array], np.ndarray],
    num_features: int,
) -> np.ndarray:
    """Return the smoothed inverse document frequency (IDF) of each feature over all documents. Values are at least 1."""
    counts = document_frequencies(docs, extract_features, num_features)
    return 1 + np.log((1 + counts[num_features]) / (1 + counts[:num_features]))


def apply_preserving_columns(
    docs: DataFrame,
    required_columns: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a transform that filters rows or rewrites ``required_columns``, and return exactly the columns of ``docs``.

    The other columns are temporarily aliased so that columns added by the transform cannot overwrite them.
    """
    aliases = {
        name: f"passenger_{index}"
        for index, name in enumerate(docs.columns)
        if name not in required_columns
    }
    aliased_docs = require_columns(docs, required_columns).toDF(
        *(aliases.get(name, name) for name in docs.columns)
    )
    return transform(aliased_docs).select(*aliased_docs.columns).toDF(*docs.columns)
