"""Jaccard similarity self-join on word n-grams, using MinHash LSH banding and exact verification.

1. Documents with the same n-gram set are collapsed into one *node*, so exact duplicates add no further work.
2. Nodes are shuffled on their band hashes. Only those that share a *bucket* with another node become candidates.
3. Each candidate is assigned to the *cell* of the leader node in its buckets, which puts a group of near-duplicates in
   one cell however many bands they share. Large cells are split into *tiles* of bounded size.
4. Each pair of tiles whose cells share a bucket is compared in a task, using the full sets. The task emits a link count
   and one link per node rather than all pairs, so its output is no larger than its input.
5. The connected components of those links are the duplicate classes.

Exact optimizations avoid quadratic cost in hot buckets (``crowds``). When the skew comes from boilerplate, nodes with
too many unique n-grams to match anything are pruned from the bucket, and nodes with half that many (``aloof``) are not
compared with each other. When it comes from near-duplicates, nodes within half the allowed distance of their consensus
set (``core``) are all linked by the triangle inequality for Jaccard distance, so they need no pairwise comparison.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import unique_column_name
from millrace.llm.arrays import (
    is_run_start,
    is_duplicated,
    offsets_to_row_indices,
    row_sums,
)
from millrace.llm.components import connected_components
from millrace.llm.frames import Columns, annotate, document_id, row_key
from millrace.llm.minhash import Banding, GramSets
from millrace.operators.joins import join_lookup, join_sparse
from millrace.operators.table_rules import require_columns
from millrace.workspace import checkpoint, measure

_TILE_GRAMS = 1 << 20
_CELL_KEYS = ("leader", "core", "aloof")
_GRAM_RANGES_SCHEMA = "range bigint, node bigint, grams array<bigint>"


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``width``-word n-grams have a Jaccard similarity of at least ``threshold``.

    There are no false positives. A pair exactly at the threshold is found with probability ``recall``, and more similar
    pairs with higher probability. Words are split on ASCII whitespace, and case is ignored. A text with fewer than
    ``width`` words is linked only to texts with the same words, so null, empty and blank texts form one class.
    Duplicate rows are treated like any other exact duplicates. Long texts are not truncated, other columns are ignored
    regardless of their names, and an empty table has no classes.
    """

    width: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    tile_nodes: int = 256

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return one row per document with ``doc_id``, ``class_id``, ``class_size`` and ``n_links``.

        A class is a connected component of linked documents. ``class_id`` is their smallest id, or null if none has one.
        ``n_links`` counts the other documents that are directly linked, including exact duplicates.
        """
        class_id = F.col("keeper.doc_id").alias("class_id")
        return self._classified(docs).select(
            "doc_id", class_id, "class_size", "n_links"
        )

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Deduplicate by keeping the row with the smallest id in each class, unchanged. Ties are broken by text hash."""
        key_column = unique_column_name(docs, "key")
        duplicate_keys = measure(
            self._classified(docs)
            .filter(F.col("class_size") > 1)
            .groupBy(
                F.col("key").alias(key_column),
                (F.col("key") == F.col("keeper.key")).alias("stays"),
            )
            .agg(F.count("*").alias("rows"))
            .filter(~F.col("stays") | (F.col("rows") > 1))
        )
        keyed_docs = docs.withColumn(key_column, row_key())
        deduplicated = join_sparse(
            keyed_docs,
            duplicate_keys.derive(duplicate_keys.frame.select(key_column)),
            [key_column],
            "anti",
        )
        keys_to_restore = measure(
            duplicate_keys.frame.filter("stays").select(key_column)
        )
        if keys_to_restore.rows:
            deduplicated = deduplicated.union(
                join_sparse(
                    keyed_docs, keys_to_restore, [key_column], "semi"
                ).dropDuplicates([key_column])
            )
        return deduplicated.drop(key_column)

    def _classified(self, docs: DataFrame) -> DataFrame:
        texts = require_columns(docs, ["doc_id", "text"]).select(
            document_id().alias("doc_id"), row_key().alias("key"), "text"
        )
        compute_signatures = partial(
            _compute_signatures,
            self.width,
            Banding.for_recall(self.threshold, self.recall, self.max_hashes),
        )
        signatures = checkpoint(
            annotate(
                texts,
                compute_signatures,
                "high bigint, low bigint, bands array<bigint>",
            ).drop("text")
        )
        sort_key = F.struct(
            F.col("doc_id").isNull().alias("has_no_id"), "doc_id", "key"
        )
        nodes = checkpoint(
            signatures.groupBy("high", "low")
            .agg(
                F.count("*").alias("copies"),
                F.min(sort_key).alias("first"),
                F.first("bands").alias("bands"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )

        verified_links = checkpoint(
            self._verify(self._thin_crowds(self._candidates(texts, nodes)))
        )
        roots = connected_components(
            verified_links.filter(F.col("root") < F.col("node"))
        )
        linked_nodes = checkpoint(
            nodes.drop("bands")
            .join(
                verified_links.groupBy("node").agg(F.sum("links").alias("links")),
                "node",
                "left",
            )
            .join(roots, "node", "left")
            .withColumns(
                {
                    "root": F.coalesce("root", "node"),
                    "n_links": F.zeroifnull("links") + F.col("copies") - 1,
                }
            )
            .filter(F.col("n_links") > 0)
        )
        classes = linked_nodes.groupBy("root").agg(
            F.min("first").alias("keeper"), F.sum("copies").alias("class_size")
        )
        class_assignments = join_lookup(linked_nodes, classes, ["root"]).select(
            "high", "low", "keeper", "class_size", "n_links"
        )
        return (
            join_lookup(signatures.drop("bands"), class_assignments, ["high", "low"])
            .withColumn("keeper", F.coalesce("keeper", sort_key))
            .fillna({"class_size": 1, "n_links": 0})
        )

    def _candidates(self, texts: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return the nodes that share a bucket, with their ``grams``, regular and hot buckets, and bucket leaders."""
        node_buckets = nodes.select("node", "high", F.explode("bands").alias("bucket"))
        bucket_stats = node_buckets.groupBy("bucket").agg(
            F.count("*").alias("nodes"), F.min("high").alias("leader")
        )
        is_hot_bucket = F.col("nodes") > self.tile_nodes
        candidate_nodes = (
            join_lookup(
                node_buckets,
                bucket_stats.filter(F.col("nodes") > 1),
                ["bucket"],
                "inner",
            )
            .groupBy("node")
            .agg(
                F.collect_list(F.when(~is_hot_bucket, F.col("bucket"))).alias(
                    "buckets"
                ),
                F.collect_list(F.when(is_hot_bucket, F.col("bucket"))).alias("crowds"),
                F.min(F.when(~is_hot_bucket, F.col("leader"))).alias("leader"),
                F.min(F.when(is_hot_bucket, F.col("leader"))).alias("crowd_leader"),
            )
            .join(nodes.select("node", "low", "copies", "first.key"), "node")
        )
        candidate_texts = join_sparse(
            texts.drop("doc_id"), candidate_nodes, ["key"], "inner"
        ).dropDuplicates(["node"])
        return checkpoint(
            annotate(
                candidate_texts,
                partial(_extract_ngrams, self.width),
                "grams array<bigint>",
            ).drop("text", "key")
        )

    def _thin_crowds(self, candidates: DataFrame) -> DataFrame:
        """Add a node's hot buckets to its ``buckets`` only if they could contain a match, and set the ``aloof`` flag."""
        hot_bucket_nodes = candidates.filter(F.size("crowds") > 0).select(
            "node", "grams"
        )
        candidates = candidates.withColumn("aloof", F.lit(False))
        if total_grams := hot_bucket_nodes.agg(F.sum(F.size("grams"))).first()[0]:
            shared_counts = (
                hot_bucket_nodes.mapInArrow(
                    partial(_split_by_hash_range, math.ceil(total_grams / _TILE_GRAMS)),
                    _GRAM_RANGES_SCHEMA,
                )
                .groupBy("range")
                .applyInArrow(_count_shared, "node bigint, shared bigint")
                .groupBy("node")
                .agg(F.sum("shared").alias("shared"))
            )
            max_overlap = F.col("shared")
            size = F.size("grams")
            can_match = max_overlap / size >= self.threshold
            candidates = join_lookup(candidates, shared_counts, ["node"]).withColumns(
                {
                    "buckets": F.when(
                        can_match, F.concat("buckets", "crowds")
                    ).otherwise(F.col("buckets")),
                    "leader": F.least(
                        F.when(can_match, F.col("crowd_leader")), "leader"
                    ),
                    "aloof": F.coalesce(
                        max_overlap / (2 * size - max_overlap) < self.threshold,
                        F.lit(False),
                    ),
                }
            )
        return candidates.filter(F.size("buckets") > 0).drop(
            "crowds", "crowd_leader", "shared"
        )

    def _verify(self, candidates: DataFrame) -> DataFrame:
        """Return rows of a ``node``, a ``root`` it is connected to, and a partial ``links`` count to sum by node."""
        flagged_nodes = checkpoint(
            self._mark_cores(candidates)
            .withColumn("size", F.size("grams"))
            .drop("grams")
        )
        cells = flagged_nodes.groupBy(*_CELL_KEYS).agg(
            self._tiles(F.col("size")),
            F.min("node").alias("root"),
            F.sum("copies").alias("cell_copies"),
        )
        node_cells = join_lookup(flagged_nodes, cells, _CELL_KEYS).withColumn(
            "cell", F.struct(*_CELL_KEYS, "tiles")
        )

        node_buckets = node_cells.select(
            "node", "cell", F.explode("buckets").alias("bucket")
        )
        multi_cell_buckets = (
            node_buckets.groupBy("bucket")
            .agg(F.collect_set("cell").alias("cells"))
            .filter(F.size("cells") > 1)
        )
        comparison_targets = (
            join_lookup(node_buckets, multi_cell_buckets, ["bucket"], "inner")
            .groupBy("node", "cell")
            .agg(F.array_distinct(F.flatten(F.collect_list("cells"))).alias("cells"))
            .select(
                "node",
                "cell",
                F.explode(F.array_remove("cells", F.col("cell"))).alias("host"),
            )
            .unionByName(
                node_cells.filter(~F.col("core")).select(
                    "node", "cell", F.col("cell").alias("host")
                )
            )
            .filter(~(F.col("cell.aloof") & F.col("host.aloof")))
        )
        source_tile = F.struct("cell", F.pmod("low", "cell.tiles").alias("tile"))
        target_tile = F.struct(F.col("host").alias("cell"), "tile")
        pairwise_links = (
            candidates.select("node", "low", "copies", "grams")
            .join(comparison_targets, "node")
            .withColumn(
                "tile",
                F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("host.tiles") - 1)),
            )
            .select(
                F.to_json(F.sort_array(F.array(source_tile, target_tile))).alias(
                    "meeting"
                ),
                F.when(source_tile < target_tile, -1)
                .when(source_tile > target_tile, 1)
                .otherwise(0)
                .alias("side"),
                *("node", "copies", "grams"),
            )
            .groupBy("meeting")
            .applyInArrow(
                _comparison(self.threshold), "node bigint, root bigint, links bigint"
            )
        )
        core_links = node_cells.filter("core").select(
            "node", "root", (F.col("cell_copies") - F.col("copies")).alias("links")
        )
        return pairwise_links.unionByName(core_links)

    def _mark_cores(self, candidates: DataFrame) -> DataFrame:
        """Add ``core``: whether a node in a large cell is close to the consensus set, one tile's majority n-grams."""
        large_cells = (
            candidates.groupBy("leader")
            .agg(self._tiles(F.size("grams")))
            .filter(F.col("tiles") > 1)
        )
        sampled_nodes = join_lookup(
            candidates, large_cells, ["leader"], "inner"
        ).filter(F.pmod("low", "tiles") == 0)
        consensus = sampled_nodes.groupBy("leader").applyInArrow(
            _compute_consensus, "leader bigint, consensus array<bigint>"
        )
        overlap = F.array_size(F.array_intersect("grams", "consensus"))
        similarity = overlap / (F.size("grams") + F.array_size("consensus") - overlap)
        is_core = F.coalesce(similarity > (1 + self.threshold) / 2, F.lit(False))
        return (
            join_lookup(candidates, consensus, ["leader"])
            .withColumn("core", is_core)
            .drop("consensus")
        )

    def _tiles(self, size: Column) -> Column:
        """Return an aggregate for a cell's tile count, based on its nodes and n-grams. A node needs at most one tile."""
        tiles_for_grams = F.sum(F.least(size, F.lit(_TILE_GRAMS))) / _TILE_GRAMS
        return F.ceil(
            F.greatest(F.count("*") / self.tile_nodes, tiles_for_grams)
        ).alias("tiles")


def _compute_signatures(width: int, banding: Banding, texts: pa.Array) -> Columns:
    gram_sets = GramSets.of(texts, width)
    high, low = gram_sets.fingerprints()
    return {"high": high, "low": low, "bands": list(banding.hashes(gram_sets))}


def _extract_ngrams(width: int, texts: pa.Array) -> Columns:
    return {"grams": GramSets.of(texts, width).to_arrow()}


def _split_by_hash_range(
    count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition each node's sorted n-gram hashes into ``count`` equal-width ranges."""
    for batch in batches:
        gram_sets = GramSets.from_arrow(batch["grams"])
        range_ids = ((gram_sets.grams >> 32) * np.uint64(count) >> 32).view(np.int64)
        row_indices = offsets_to_row_indices(gram_sets.offsets)
        run_starts = np.flatnonzero(is_run_start(row_indices, range_ids))
        gram_slices = GramSets(
            gram_sets.grams, np.append(run_starts, len(row_indices))
        ).to_arrow()
        yield pa.record_batch(
            {
                "range": range_ids[run_starts],
                "node": batch["node"].take(row_indices[run_starts]),
                "grams": gram_slices,
            }
        )


def _count_shared(pieces: pa.Table) -> pa.Table:
    gram_sets = GramSets.from_arrow(pieces["grams"].combine_chunks())
    return pa.table(
        {
            "node": pieces["node"],
            "shared": row_sums(is_duplicated(gram_sets.grams), gram_sets.offsets),
        }
    )


def _compute_consensus(tile: pa.Table) -> pa.Table:
    grams, counts = np.unique(
        tile["grams"].combine_chunks().flatten().to_numpy(), return_counts=True
    )
    return pa.table(
        {"leader": tile["leader"][:1], "consensus": [grams[2 * counts > len(tile)]]}
    )


def _comparison(threshold: float) -> Callable[[pa.Table], pa.Table]:
    def compare_tiles(tile_pair: pa.Table) -> pa.Table:
        """Compare nodes across the two tiles, or all nodes when a tile is paired with itself."""
        tile_pair = tile_pair.sort_by("node")
        nodes, sides, copies = (
            tile_pair[name].to_numpy() for name in ("node", "side", "copies")
        )
        similarities = GramSets.from_arrow(
            tile_pair["grams"].combine_chunks()
        ).similarities()
        adjacency = (similarities >= threshold) & (sides[:, None] == -sides)
        roots = np.arange(len(nodes))
        while not np.array_equal(
            min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1), roots
        ):
            roots = min_roots[min_roots]
        has_link = adjacency.any(axis=1)
        return pa.table(
            {
                "node": nodes[has_link],
                "root": nodes[roots[has_link]],
                "links": adjacency[has_link] @ copies,
            }
        )

    return compare_tiles
