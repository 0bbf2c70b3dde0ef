"""Boilerplate line removal using a sharded minimal perfect hash index of the corpus's distinct lines.

Line text is not shuffled for counting: only 128-bit line hashes are aggregated. Each index shard holds a perfect hash
function and the three arrays it indexes: line fingerprint, document count and the id of the document that retains the
line. This takes under 21 bytes per line. Lines unique to one document need no entry, as they match no fingerprint.
"""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import unique_column_name
from millrace.llm.arrays import (
    is_run_start,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
)
from millrace.llm.frames import (
    Columns,
    annotate,
    document_id,
    iter_blocks,
    row_key,
    valid_utf8_text,
)
from millrace.llm.perfect_hash import PerfectHash
from millrace.operators.joins import join_lookup, join_sparse
from millrace.operators.table_rules import require_columns
from millrace.workspace import Measured, checkpoint, measure

_NULL_ID_SENTINEL = -(1 << 63)
_RESULT_SCHEMA = "text string, n_lines bigint, n_dropped bigint"

# Name and NumPy dtype of each array in a serialized shard.
_SHARD_DTYPES = {
    "level_bits": "<i8",
    "bits": "<u8",
    "ranks": "<u4",
    "fingerprints": "<u8",
    "counts": "<u4",
    "keepers": "<i8",
}


@dataclass(frozen=True)
class LineIndex:
    """Index of lines of at least ``min_length`` code points that occur in multiple documents, one row per shard.

    Lines are normalized before hashing by trimming ASCII whitespace and lowercasing ASCII letters.
    """

    shards: Measured
    shard_count: int
    shard_lines: int
    min_length: int

    @classmethod
    def build(
        cls, docs: DataFrame, min_length: int = 40, shard_lines: int = 1_000_000
    ) -> "LineIndex":
        """Compute each line's document frequency and build about one shard per ``shard_lines`` distinct lines."""
        is_repeated = F.col("documents") > 1
        # Collapse single-document lines into one count row. They also probe the shards, so they affect the shard count.
        line_counts = checkpoint(
            _line_hashes(docs, min_length)
            .groupBy("address", "fingerprint")
            .agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
            .groupBy(
                *(
                    F.when(is_repeated, F.col(name)).alias(name)
                    for name in ("address", "fingerprint", "keeper")
                )
            )
            .agg(F.max("documents").alias("documents"), F.count("*").alias("lines"))
        )
        shard_count = max(
            1,
            math.ceil((line_counts.agg(F.sum("lines")).first()[0] or 0) / shard_lines),
        )
        schema = ", ".join(
            [
                "shard bigint, probes bigint",
                *(f"{name} binary" for name in _SHARD_DTYPES),
            ]
        )
        entries = line_counts.filter(is_repeated).withColumn(
            "shard", F.pmod("address", F.lit(shard_count))
        )
        shards = measure(entries.groupBy("shard").applyInArrow(_build_shard, schema))
        return cls(shards, shard_count, shard_lines, min_length)

    def remove_from(self, docs: DataFrame, min_documents: int = 5) -> DataFrame:
        """Drop the lines found in at least ``min_documents`` documents from all but the one with the largest id.

        If its measured size is small enough, the index is broadcast to avoid a shuffle. Otherwise line hashes are
        shuffled to their shards. Shards skewed by very common lines are replicated across several tasks.
        """
        if not self.shards.fits_broadcast:
            return self._remove_by_visiting_shards(docs, min_documents)
        shards = {
            row["shard"]: _Shard.of(row)
            for row in self.shards.frame.toArrow().to_pylist()
        }
        remove_lines = partial(
            _remove_lines_by_lookup,
            shards,
            self.shard_count,
            self.min_length,
            min_documents,
        )
        return annotate(
            docs, remove_lines, _RESULT_SCHEMA, valid_utf8_text(), _non_null_id()
        )

    def _remove_by_visiting_shards(
        self, docs: DataFrame, min_documents: int
    ) -> DataFrame:
        shards = self.shards.frame.withColumn(
            "copies", F.ceil(F.col("probes") / self.shard_lines)
        )
        row_hash = F.xxhash64(row_key())
        hashes = _line_hashes(docs, self.min_length, row_hash.alias("sender"))
        hashes = hashes.withColumn("shard", F.pmod("address", F.lit(self.shard_count)))
        salted_probes = join_lookup(
            hashes, shards.select("shard", "copies"), ["shard"], "inner"
        )
        salted_probes = salted_probes.withColumn(
            "copy", F.pmod("sender", "copies")
        ).drop("copies")
        replicas = shards.withColumn(
            "copy", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("copies") - 1))
        )

        def probe_shard(probes: pa.Table, shard_table: pa.Table) -> pa.Table:
            shard = _Shard.of(shard_table.to_pylist()[0])
            drop_mask = shard.doomed(
                _line_keys(probes), probes["doc_id"].to_numpy(), min_documents
            )
            return probes.select(["sender", "fingerprint"]).filter(pa.array(drop_mask))

        join_key = unique_column_name(docs, "owner")
        drop_list_col = unique_column_name(docs, "doomed")
        drop_lists = (
            salted_probes.groupBy("shard", "copy")
            .cogroup(replicas.groupBy("shard", "copy"))
            .applyInArrow(probe_shard, "sender bigint, fingerprint bigint")
            .groupBy(F.col("sender").alias(join_key))
            .agg(F.collect_set("fingerprint").alias(drop_list_col))
        )
        joined = join_sparse(
            docs.withColumn(join_key, row_hash), drop_lists, [join_key]
        )
        remove_lines = partial(_remove_lines_by_fingerprint, self.min_length)
        return annotate(
            joined,
            remove_lines,
            _RESULT_SCHEMA,
            valid_utf8_text(),
            F.col(drop_list_col),
        ).drop(join_key, drop_list_col)


def remove_repeated_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and add ``n_lines`` (the count before removal) and ``n_dropped``.

    Lines are split on line feeds. Null or empty text counts as one empty line and is unchanged; text with every line
    removed becomes empty. Every row counts as a document, including duplicates. Null ids rank lowest, and all rows tied
    for the largest id keep the line. Lines are hashed in full regardless of length. Empty input gives empty output.
    Extra columns pass through unless their names collide with the two new columns.
    """
    if min_documents < 2:
        raise ValueError("a line is repeated only if at least two documents have it")
    return LineIndex.build(docs, min_length).remove_from(docs, min_documents)


@dataclass(frozen=True)
class _Shard:
    function: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray

    @classmethod
    def of(cls, row: Mapping[str, bytes]) -> "_Shard":
        arrays = [
            np.frombuffer(row[name], dtype) for name, dtype in _SHARD_DTYPES.items()
        ]
        return cls(PerfectHash(*arrays[:3]), *arrays[3:])

    def doomed(
        self, keys: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return a boolean mask of the lines to drop from their documents."""
        indices = self.function.numbers(keys)
        is_match = (indices >= 0) & (self.fingerprints[indices] == keys[:, 1])
        return (
            is_match
            & (self.counts[indices] >= min_documents)
            & (self.keepers[indices] != doc_ids)
        )


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = _line_keys(lines)
    doc_counts = lines["documents"].to_numpy()
    perfect_hash = PerfectHash.build(keys)
    order = np.argsort(perfect_hash.numbers(keys))
    arrays = vars(perfect_hash) | {
        "fingerprints": keys[order, 1],
        "counts": np.minimum(doc_counts[order], np.iinfo(np.uint32).max),
        "keepers": lines["keeper"].to_numpy()[order],
    }
    serialized = {
        name: [arrays[name].astype(dtype).tobytes()]
        for name, dtype in _SHARD_DTYPES.items()
    }
    return pa.table(
        {"shard": lines["shard"][:1], "probes": [doc_counts.sum()], **serialized}
    )


class _Lines:
    """A block of texts split into ``lines``, with hash ``keys`` and source ``rows`` for those indexed by ``long``."""

    def __init__(self, texts: pa.Array, min_length: int):
        split = pc.split_pattern(pc.fill_null(texts, ""), "\n")
        self.is_null = texts.is_null()
        self.lines = split.flatten()
        self.offsets = lengths_to_offsets(split.value_lengths().to_numpy())
        trimmed = pc.ascii_trim_whitespace(self.lines)
        self.long = np.flatnonzero(pc.utf8_length(trimmed).to_numpy() >= min_length)
        normalized = (
            pc.ascii_lower(trimmed.take(self.long)).cast(pa.binary()).to_pylist()
        )
        self.keys = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, normalized)), "<u8"
        ).reshape(-1, 2)
        self.rows = offsets_to_row_indices(self.offsets)[self.long]

    def without(self, drop_mask: np.ndarray) -> Columns:
        """Rebuild the texts without the lines flagged in ``drop_mask``, which has one entry per ``long`` line."""
        keep_mask = np.ones(len(self.lines), bool)
        keep_mask[self.long[drop_mask]] = False
        n_lines = np.diff(self.offsets)
        n_kept = row_sums(keep_mask, self.offsets)
        lines = self.lines.filter(pa.array(keep_mask)).cast(pa.string())
        texts = pc.binary_join(
            pa.ListArray.from_arrays(
                lengths_to_offsets(n_kept), lines, mask=self.is_null
            ),
            "\n",
        )
        return {"text": texts, "n_lines": n_lines, "n_dropped": n_lines - n_kept}


def _line_hashes(docs: DataFrame, min_length: int, *extra_cols: Column) -> DataFrame:
    """Return one row per distinct long line in each document, with ``doc_id``, ``extra_cols`` and both hashes."""

    def hash_lines(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            for texts, *passthrough in iter_blocks(batch.columns):
                lines = _Lines(texts, min_length)
                columns = (lines.rows, *lines.keys.view(np.int64).T)
                order = np.lexsort(columns)
                distinct = order[is_run_start(*(values[order] for values in columns))]
                rows, addresses, fingerprints = (values[distinct] for values in columns)
                names = [*batch.column_names[1:], "address", "fingerprint"]
                yield pa.record_batch(
                    [
                        *(values.take(rows) for values in passthrough),
                        addresses,
                        fingerprints,
                    ],
                    names,
                )

    require_columns(docs, ["doc_id", "text"])
    texts = docs.select(
        valid_utf8_text().alias("text"), _non_null_id().alias("doc_id"), *extra_cols
    )
    return texts.mapInArrow(
        hash_lines,
        f"{texts.drop('text').schema.toDDL()}, address bigint, fingerprint bigint",
    )


def _remove_lines_by_lookup(
    shards: Mapping[int, _Shard],
    shard_count: int,
    min_length: int,
    min_documents: int,
    texts: pa.Array,
    ids: pa.Array,
) -> Columns:
    lines = _Lines(texts, min_length)
    shard_ids = lines.keys[:, 0].view(np.int64) % shard_count
    doc_ids = ids.to_numpy()[lines.rows]
    drop_mask = np.zeros(len(shard_ids), bool)
    for shard_id in shards.keys() & set(shard_ids.tolist()):
        indices = np.flatnonzero(shard_ids == shard_id)
        drop_mask[indices] = shards[shard_id].doomed(
            lines.keys[indices], doc_ids[indices], min_documents
        )
    return lines.without(drop_mask)


def _remove_lines_by_fingerprint(
    min_length: int, texts: pa.Array, fingerprints: pa.Array
) -> Columns:
    lines = _Lines(texts, min_length)
    drop_sets = [set(drop_list or ()) for drop_list in fingerprints.to_pylist()]
    candidates = zip(lines.rows.tolist(), lines.keys[:, 1].view(np.int64).tolist())
    return lines.without(
        np.array(
            [fingerprint in drop_sets[row] for row, fingerprint in candidates], bool
        )
    )


def _line_keys(lines: pa.Table) -> np.ndarray:
    return np.column_stack(
        [lines["address"].to_numpy(), lines["fingerprint"].to_numpy()]
    ).view(np.uint64)


def _non_null_id() -> Column:
    return F.coalesce(document_id(), F.lit(_NULL_ID_SENTINEL))
