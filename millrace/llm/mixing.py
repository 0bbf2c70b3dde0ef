"""Weighted source mixing on a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are shuffled, repeated as needed to meet its target, and packed into blocks of equal word count.
The training order is a sequence of slots. Slot ``i`` maps to the ``i``-th van der Corput point (``i`` bit-reversed) and
is assigned to the source whose cumulative weight interval contains that point. A source's n-th slot gets its n-th
shuffled block. Each source's share is therefore exact overall and nearly exact over any contiguous range of slots.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.frames import document_id, row_key
from millrace.operators.joins import join_lookup
from millrace.operators.ranking import with_row_number, with_running_total
from millrace.operators.table_rules import require_columns
from millrace.workspace import Measured, checkpoint, measure

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_AND_SPACE_PATTERN = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"

# Bin size used to turn the range join between points and sources into an equi-join.
_CELL_POINTS = 64


@dataclass(frozen=True)
class Mixture:
    """A planned data mixture.

    ``sources`` has each source's ``source_size`` and ``target`` in words. ``schedule`` has one row per document segment
    in a block, with ``slot``, ``place`` (offset within the block), ``source``, ``doc_id``, ``epoch``, ``first_word``
    and ``n_words``. Sort by ``slot`` and ``place`` to get the training order. Slot numbers are not contiguous.
    """

    documents: DataFrame
    sources: Measured
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``size``, its source's size and target, and the words ``taken``, including repeats."""
        combined = self.documents.unionByName(
            self.schedule.select("key", "source", "n_words"), allowMissingColumns=True
        )
        totals = combined.groupBy("key", "source").agg(
            F.max("doc_id").alias("doc_id"),
            F.max("size").alias("size"),
            F.zeroifnull(F.sum("n_words")).alias("taken"),
        )
        joined = join_lookup(totals, self.sources, ["source"])
        return joined.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def with_texts(self, docs: DataFrame) -> DataFrame:
        """Return the schedule with each segment's ``text``, sliced from the documents used to plan the mixture."""
        segment = F.struct(
            "slot", "place", "source", "doc_id", "epoch", "first_word", "n_words"
        )
        segments = self.schedule.groupBy("key").agg(
            F.collect_list(segment).alias("pieces")
        )
        texts = docs.select(row_key().alias("key"), "text").dropDuplicates(["key"])
        # Exploding a single-element array makes Spark split each text once rather than once per segment.
        words_col = F.explode(
            F.array(F.regexp_extract_all("text", F.lit(_WORD_AND_SPACE_PATTERN), 0))
        ).alias("words")

        def with_text(segment: Column) -> Column:
            words = F.slice(
                "words",
                (segment.first_word + 1).cast("int"),
                segment.n_words.cast("int"),
            )
            return segment.withField("text", F.array_join(words, ""))

        return (
            segments.join(texts, "key")
            .select("pieces", words_col)
            .select(F.inline(F.transform("pieces", with_text)))
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``share`` times the corpus word count, split by each ``source``'s ``weight`` in ``weights``.

    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed by weight. Each source
    contributes its target, rounded to whole words. The result is deterministic for a given input and seed. Words are
    split on ASCII whitespace, so null and empty texts are never sampled. Null is a valid source, and sources without a
    positive weight contribute nothing. Rows are deduplicated on id, source and text, even if the id is null. Long texts
    span multiple blocks. Extra columns are ignored regardless of name, and empty input gives an empty mixture.
    """
    require_columns(docs, ["doc_id", "text", "source"])
    word_count = (
        F.zeroifnull(F.regexp_count("text", F.lit(_WORD_PATTERN)))
        .cast("bigint")
        .alias("size")
    )
    doc_sizes = docs.select(
        document_id().alias("doc_id"), row_key().alias("key"), "source", word_count
    )
    documents = checkpoint(doc_sizes.distinct())

    source_sizes = documents.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    weights = (
        require_columns(weights, ["source", "weight"])
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    sources = _with_targets(
        measure(join_lookup(source_sizes, weights, ["source"])), share, max_epochs
    )

    quotas = sources.frame.withColumn("quota", F.round("target").cast("bigint")).filter(
        F.col("quota") > 0
    )
    quotas = quotas.withColumn(
        "blocks", _integer_divide(F.col("quota") + block_words - 1, block_words)
    )
    cumulative = with_running_total(
        sources.derive(quotas), [], ["source"], F.col("blocks")
    ).frame
    # first_point also serves as a non-null surrogate key for the source.
    plan = measure(
        cumulative.withColumnRenamed("weight_before", "first_point").drop(
            "group_weight", "target"
        )
    )

    segments = _pack_into_blocks(documents, plan, block_words, seed)
    schedule = segments.join(_assign_slots(plan, seed), ["first_point", "block"])
    columns = [
        "slot",
        "place",
        "source",
        "doc_id",
        "epoch",
        "first_word",
        "n_words",
        "key",
    ]
    return Mixture(
        documents,
        sources.derive(sources.frame.drop("documents")),
        schedule.select(*columns),
    )


def cycling_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    ranked = with_row_number(
        docs.select("source").distinct(), [F.col("source").asc_nulls_last()]
    )
    return ranked.select(
        "source",
        F.lit(list(map(float, cycle)))[(F.col("place") - 1) % len(cycle)].alias(
            "weight"
        ),
    )


def _with_targets(sources: Measured, share: float, max_epochs: int) -> Measured:
    """Add ``target`` by water-filling: ``min(cap, weight * scale)``, with the scale chosen to fill the budget.

    Sources reach their caps in order of cap-to-weight ratio. Assuming that only the first k are capped gives a lower
    bound on the scale that is exact for the correct k. The scale is thus the maximum over k, with no iteration needed.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * max_epochs
    budget = share * (sources.frame.agg(F.sum("source_size")).first()[0] or 0)
    weighted = sources.derive(
        sources.frame.filter(weight > 0).withColumn("ratio", cap / weight)
    )
    running_caps = with_running_total(weighted, [], ["ratio", "source"], cap)
    running_caps = running_caps.derive(
        running_caps.frame.withColumnRenamed("weight_before", "caps_before").drop(
            "group_weight"
        )
    )
    running_weights = with_running_total(
        running_caps, [], [F.desc("ratio"), F.desc("source")], weight
    ).frame
    scale = (
        running_weights.agg(
            F.max((budget - F.col("caps_before")) / (F.col("weight_before") + weight))
        ).first()[0]
        or 0.0
    )
    target = F.least(cap.cast("double"), weight * scale)
    return sources.derive(sources.frame.withColumn("target", target).drop("weight"))


def _pack_into_blocks(
    documents: DataFrame, plan: Measured, block_words: int, seed: int
) -> DataFrame:
    """Concatenate each source's documents, reshuffled every epoch, and split them into blocks up to its quota."""
    last_epoch = _integer_divide(F.col("quota") - 1, F.col("source_size"))
    epoch_docs = (
        join_lookup(documents.filter(F.col("size") > 0), plan, ["source"], "inner")
        .withColumn("epoch", _explode_range(F.lit(0), last_epoch))
        .withColumn("draw", F.xxhash64("key", "epoch", F.lit(seed)))
    )
    n_buckets = F.ceil(F.sqrt("documents"))
    doc_offsets = _with_exclusive_prefix_sum(
        epoch_docs,
        F.col("epoch") * n_buckets + F.pmod("draw", n_buckets),
        ["draw", "key"],
        F.col("size"),
    )

    start = F.col("before")
    end = F.least(F.col("before") + F.col("size"), F.col("quota"))
    block_start = F.col("block") * block_words
    segment_start = F.greatest(start, block_start)
    return (
        doc_offsets.filter(start < F.col("quota"))
        .withColumn(
            "block",
            _explode_range(
                _integer_divide(start, block_words),
                _integer_divide(end - 1, block_words),
            ),
        )
        .withColumn("place", segment_start - block_start)
        .withColumn("first_word", segment_start - start)
        .withColumn("n_words", F.least(end, block_start + block_words) - segment_start)
    )


def _assign_slots(plan: Measured, seed: int) -> DataFrame:
    """Assign a ``slot`` to each ``block`` of each source. Points beyond the last source's interval are unused."""
    n_bits = max(
        1, ((plan.frame.agg(F.sum("blocks")).first()[0] or 1) - 1).bit_length()
    )
    slot = F.col("slot")
    first_point = F.col("first_point")
    n_blocks = F.col("blocks")
    point = F.conv(F.reverse(F.lpad(F.bin(slot), n_bits, "0")), 2, 10).cast("bigint")
    points = (
        plan.frame.sparkSession.range(1 << n_bits)
        .toDF("slot")
        .withColumn("point", point)
    )
    bins = _explode_range(
        _integer_divide(first_point, _CELL_POINTS),
        _integer_divide(first_point + n_blocks - 1, _CELL_POINTS),
    )
    source_slots = checkpoint(
        points.withColumn("cell", _integer_divide(F.col("point"), _CELL_POINTS))
        .join(plan.frame.select("first_point", "blocks", bins.alias("cell")), "cell")
        .select(
            "slot",
            "first_point",
            "blocks",
            (F.col("point") - first_point).alias("block"),
        )
        .filter(F.col("block").between(0, n_blocks - 1))
    )
    ranked_slots = _with_exclusive_prefix_sum(
        source_slots.select("first_point", "slot"),
        F.shiftright(slot, n_bits // 2),
        ["slot"],
        F.lit(1),
    )
    hashed_blocks = source_slots.drop("slot").withColumn(
        "draw", F.xxhash64("first_point", "block", F.lit(seed))
    )
    shuffled_blocks = _with_exclusive_prefix_sum(
        hashed_blocks,
        F.pmod("draw", F.ceil(F.sqrt(n_blocks))),
        ["draw", "block"],
        F.lit(1),
    )
    return ranked_slots.join(shuffled_blocks, ["first_point", "before"]).select(
        "first_point", "block", "slot"
    )


def _with_exclusive_prefix_sum(
    df: DataFrame, bucket: Column, order_by: Sequence[str], weight: Column
) -> DataFrame:
    """Add ``before``: the exclusive prefix sum of ``weight`` per source, ordered by ``bucket`` and then ``order_by``.

    With about sqrt(n) buckets for a source of n rows, each window partition holds only about sqrt(n) rows.
    """

    def sum_preceding(value: Column, window: Window) -> Column:
        return (
            F.sum(value).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - value
        )

    df = df.withColumn("lane", bucket)
    totals = df.groupBy("first_point", "lane").agg(F.sum(weight).alias("total"))
    bucket_offset = sum_preceding(
        F.col("total"), Window.partitionBy("first_point").orderBy("lane")
    ).alias("before")
    offset_in_bucket = sum_preceding(
        weight, Window.partitionBy("first_point", "lane").orderBy(*order_by)
    )
    joined = df.join(
        totals.select("first_point", "lane", bucket_offset), ["first_point", "lane"]
    )
    return joined.withColumn("before", F.col("before") + offset_in_bucket).drop("lane")


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Apply integer division, which stays exact beyond the 53-bit precision of a double."""
    return F.call_function("div", dividend, F.lit(divisor))


def _explode_range(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(first.cast("bigint"), last))
