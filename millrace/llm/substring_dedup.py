"""Exact substring deduplication using a distributed merge sort of a sparse suffix array.

Each task sorts its sampled suffixes into runs, front-codes them and shuffles them to buckets. Each bucket merges its
runs with a loser tree that skips known common prefixes and also yields the longest common prefix (LCP) array, from
which duplicates are found. Sampling misses no duplicates (see ``suffix_runs``), and matches compare bytes, not hashes.

Suffixes are hash-partitioned by prefix, which balances the buckets and co-locates all candidate matches. Three
mechanisms bound the work per task. Identical entries are marked and deduplicated in the first task that sees them
together. Hot prefixes, shared by many distinct entries, are expanded to one entry per window to reduce skew. When the
bucket count exceeds the fan-out, runs are merged and repartitioned over multiple levels.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import unique_column_name
from millrace.llm.arrays import (
    span_coverage_mask,
    is_run_start,
    merge_spans,
    mix,
    lengths_to_offsets,
    concat_ranges,
    group_records_by_row,
)
from millrace.llm.blocks import TextBlock
from millrace.llm.frames import Columns, annotate, iter_blocks, row_key
from millrace.llm.suffix_runs import (
    ENTRY_DTYPE,
    Suffixes,
    anchored_windows,
    slice_bytes,
    hash_byte_strings,
)
from millrace.operators.joins import join_sparse
from millrace.operators.table_rules import require_columns
from millrace.workspace import checkpoint

# Each shuffle record holds either a sorted run or a span already known to be a duplicate.
_SHUFFLE_SCHEMA = (
    "task int, run binary, id bigint, checksum int, start bigint, end bigint"
)
_SHUFFLE_ARROW_SCHEMA = pa.schema(
    {
        "task": "int32",
        "run": "binary",
        "id": "int64",
        "checksum": "int32",
        "start": "int64",
        "end": "int64",
    }
)
_SAMPLE_SCHEMA = "start bigint, entry bigint, windows bigint"
_RESULT_SCHEMA = (
    "text string, kept_bytes binary, removed array<struct<start: bigint, end: bigint>>"
)

# Partition planning samples 1 in N entries and caps the number of hot keys. Neither setting affects the result.
_PLANNING_RATE = 64
_MAX_HOT_KEYS = 1 << 20


@dataclass(frozen=True)
class SubstringDedup:
    """Removes every byte covered by a ``window``-byte substring that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within one text. Matches never span texts.
    Duplicate rows are therefore emptied unless shorter than the window. Null text stays null and has no bytes.
    Each task sorts or merges about ``task_entries`` suffixes at a time and splits them into at most ``fan_out`` runs.
    """

    window: int = 200
    depth: int = 32
    task_entries: int = 80_000
    fan_out: int = 4096

    def remove(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``text`` and add ``removed`` (the maximal removed UTF-8 byte spans) and ``kept_bytes``.

        A span may split a multi-byte character, whose remaining bytes appear in ``kept_bytes`` but not in ``text``.
        All rows are returned, including those with a null id, and empty input gives empty output. Long texts are not
        truncated. Other columns pass through, except that existing ``removed`` and ``kept_bytes`` are replaced.
        """
        if not 0 < self.depth <= self.window < 1 << 15:
            raise ValueError(
                "the depth must be positive and at most the window, which must be under 32,768"
            )
        content = F.col("text").cast("string").cast("binary")
        keyed_df = require_columns(docs, ["doc_id", "text"]).select(
            content.alias("content"), row_key().alias("key")
        )
        key_col = unique_column_name(docs, "key")
        spans_col = unique_column_name(docs, "spans")
        spans_df = (
            self._repeated_spans(keyed_df.select("content", "key.*"))
            .groupBy(F.struct("id", "checksum").alias(key_col))
            .agg(
                F.collect_set(F.shiftleft("start", 32) + F.col("end")).alias(spans_col)
            )
        )
        joined_df = join_sparse(
            docs.withColumn(key_col, row_key()), spans_df, [key_col]
        )
        return annotate(
            joined_df, _remove_spans, _RESULT_SCHEMA, content, F.col(spans_col)
        ).drop(key_col, spans_col)

    def _repeated_spans(self, texts: DataFrame) -> DataFrame:
        buckets, hot_keys = self._plan(texts)
        levels = max(1, math.ceil(math.log(buckets, self.fan_out)))
        fan_out = math.ceil(buckets ** (1 / levels))
        build_runs = partial(
            _build_initial_runs,
            self.window,
            self.depth,
            hot_keys,
            self.task_entries,
            fan_out,
            fan_out ** (levels - 1),
        )
        # Sort for determinism, so a task retried after an executor failure emits identical shuffle records.
        records = texts.sortWithinPartitions("id", "checksum").mapInArrow(
            build_runs, _SHUFFLE_SCHEMA
        )
        shuffle_stages = [
            partial(_build_shuffle_records, fan_out**level, fan_out ** (levels - level))
            for level in range(2, levels + 1)
        ]
        for post_merge in (
            *shuffle_stages,
            partial(_find_duplicate_spans, self.window, self.depth),
        ):
            records = (
                records.repartitionById(fan_out**levels, "task")
                .groupBy("task")
                .applyInArrow(_make_merger(post_merge), _SHUFFLE_SCHEMA)
            )
        return records

    def _plan(self, texts: DataFrame) -> tuple[int, np.ndarray]:
        """Return the bucket count and the hot keys: hashes of prefixes that would each fill much of a bucket."""
        sample_df = texts.mapInArrow(
            partial(_sample_anchors, self.window, self.depth), _SAMPLE_SCHEMA
        )
        stats = checkpoint(
            sample_df.groupBy("start").agg(
                (
                    F.count_distinct("entry") * _PLANNING_RATE * 8 > self.task_entries
                ).alias("is_crowded"),
                F.count("*").alias("entries"),
                F.sum("windows").alias("windows"),
            )
        )
        load = stats.agg(
            F.sum(
                F.when(F.col("is_crowded"), F.col("windows")).otherwise(
                    F.col("entries")
                )
            )
        ).first()[0]
        hot_keys = (
            stats.filter("is_crowded")
            .orderBy(F.desc("entries"), "start")
            .limit(_MAX_HOT_KEYS)
            .select("start")
        )
        return (
            max(1, math.ceil((load or 0) * _PLANNING_RATE / self.task_entries)),
            hot_keys.toArrow()[0].to_numpy(),
        )


def _sample_anchors(
    window: int, depth: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [np.zeros((3, 0), np.int64)]
        for texts, *_ in iter_blocks(batch.columns):
            block = TextBlock.of(texts)
            data = block.data.tobytes()
            for anchors, firsts, lasts in anchored_windows(block, window, depth):
                entry_hashes = hash_byte_strings(
                    slice_bytes(data, firsts, lasts + window)
                )
                is_sampled = entry_hashes % _PLANNING_RATE == 0
                prefix_hashes = hash_byte_strings(
                    slice_bytes(data, anchors[is_sampled], anchors[is_sampled] + depth)
                )
                parts.append(
                    np.stack(
                        [
                            prefix_hashes,
                            entry_hashes[is_sampled],
                            (lasts - firsts + 1)[is_sampled],
                        ]
                    )
                )
        yield pa.record_batch(
            list(np.concatenate(parts, axis=1)), ["start", "entry", "windows"]
        )


def _iter_suffixes(
    window: int, depth: int, crowded: np.ndarray, batch: pa.RecordBatch
) -> Iterator[Suffixes]:
    hot_keys = set(crowded.tolist())
    for texts, ids, checksums in iter_blocks(batch.columns):
        block = TextBlock.of(texts)
        data = block.data.tobytes()
        for anchors, firsts, lasts in anchored_windows(block, window, depth):
            is_hot = np.zeros(len(anchors), bool)
            if hot_keys:
                is_hot[:] = [
                    key in hot_keys
                    for key in hash_byte_strings(
                        slice_bytes(data, anchors, anchors + depth)
                    )
                ]
            hot_starts = concat_ranges(firsts[is_hot], (lasts - firsts + 1)[is_hot])
            anchors, firsts, lasts = (
                np.append(hot_starts, offsets[~is_hot])
                for offsets in (anchors, firsts, lasts)
            )

            rows = np.searchsorted(block.offsets, anchors, "right") - 1
            entries = np.zeros(len(anchors), ENTRY_DTYPE)
            entries["id"], entries["checksum"] = (
                ids.to_numpy()[rows],
                checksums.to_numpy()[rows],
            )
            entries["anchor"] = anchors - block.offsets[rows]
            entries["context"], entries["suffix"] = (
                anchors - firsts,
                lasts + window - anchors,
            )
            entries["routed_by"] = np.where(
                np.arange(len(anchors)) < len(hot_starts), window, depth
            )
            yield Suffixes(
                entries,
                slice_bytes(data, anchors, lasts + window),
                slice_bytes(data, firsts, anchors),
            )


def _build_initial_runs(
    window: int,
    depth: int,
    crowded: np.ndarray,
    limit: int,
    buckets: int,
    lanes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, n_entries = [], 0
    for batch in batches:
        for part in _iter_suffixes(window, depth, crowded, batch):
            buffer.append(part)
            n_entries += len(part.entries)
            if n_entries >= limit:
                yield from _build_shuffle_records(
                    buckets, lanes, Suffixes.joined(buffer).sorted()
                ).to_batches()
                buffer, n_entries = [], 0
    if n_entries:
        yield from _build_shuffle_records(
            buckets, lanes, Suffixes.joined(buffer).sorted()
        ).to_batches()


def _make_merger(
    post_merge: Callable[[Suffixes], pa.Table],
) -> Callable[[pa.Table], pa.Table]:
    def merge(records: pa.Table) -> pa.Table:
        runs = records["run"].drop_null().to_pylist()
        spans = records.filter(records["run"].is_null())
        return (
            pa.concat_tables(
                [spans.cast(_SHUFFLE_ARROW_SCHEMA), post_merge(Suffixes.merged(runs))]
            )
            if runs
            else spans
        )

    return merge


def _build_shuffle_records(buckets: int, lanes: int, ordered: Suffixes) -> pa.Table:
    """Return the next level's runs, with each bucket salted across ``lanes`` tasks, and the known duplicate spans."""
    distinct, duplicates = ordered.without_twins()
    salt = (
        int(hash_byte_strings([distinct.suffixes[len(distinct.suffixes) // 2]])[0])
        % lanes
    )
    runs = [
        {"task": salt * buckets + bucket, "run": run}
        for bucket, run in distinct.runs(buckets)
    ]
    return pa.concat_tables(
        [
            pa.Table.from_pylist(runs, _SHUFFLE_ARROW_SCHEMA),
            _build_span_records(duplicates, buckets * lanes),
        ]
    )


def _find_duplicate_spans(window: int, depth: int, ordered: Suffixes) -> pa.Table:
    return _build_span_records(ordered.repeats(window, depth))


def _build_span_records(entries: np.ndarray, n_tasks: int = 1) -> pa.Table:
    entries = entries[np.lexsort((entries["checksum"], entries["id"]))]
    is_first = is_run_start(entries["id"], entries["checksum"])
    anchors = entries["anchor"].astype(np.int64)
    rows, starts, ends = merge_spans(
        np.cumsum(is_first) - 1,
        anchors - entries["context"],
        anchors + entries["suffix"],
    )
    ids = entries["id"][is_first][rows]
    checksums = entries["checksum"][is_first][rows]
    task_ids = mix(ids ^ starts).view(np.int64) % n_tasks
    return pa.table(
        [task_ids, pa.nulls(len(rows), pa.binary()), ids, checksums, starts, ends],
        schema=_SHUFFLE_ARROW_SCHEMA,
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    block = TextBlock.of(texts)
    packed_spans = spans.flatten().to_numpy()
    row_indices = np.repeat(
        np.arange(len(block)), pc.fill_null(spans.value_lengths(), 0).to_numpy()
    )
    rows, starts, ends = merge_spans(
        row_indices, packed_spans >> 32, packed_spans & 0xFFFFFFFF
    )
    is_removed = span_coverage_mask(
        block.offsets[rows] + starts, block.offsets[rows] + ends, len(block.data)
    )
    kept_bytes = TextBlock(
        block.data[~is_removed],
        lengths_to_offsets(block.lengths - block.count(is_removed)),
    ).to_arrow()
    decoded = pa.array(
        [raw.decode(errors="ignore") for raw in kept_bytes.to_pylist()],
        mask=np.asarray(texts.is_null()),
    )
    return {
        "text": decoded,
        "kept_bytes": kept_bytes,
        "removed": group_records_by_row(rows, len(block), start=starts, end=ends),
    }
