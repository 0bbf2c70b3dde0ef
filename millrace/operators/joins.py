"""Many-to-one joins that handle skewed join keys."""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.errors import DuplicateKeyError
from millrace.functions.names import unique_column_name
from millrace.operators.estimates import frequent_items
from millrace.workspace import (
    BROADCAST_BYTES,
    Measured,
    checkpoint,
    measure,
    get_size_limit,
)

JoinKind = Literal["left", "inner", "semi", "anti"]

# A key is hot if it has at least this fraction of the rows. The sketch reports at most 2 / _HOT_KEY_FRACTION hot keys.
_HOT_KEY_FRACTION = 0.0005
_STREAM_SALT_BUCKETS = 16
_MAX_KEYS_IN_MESSAGE = 5

# The Bloom filter is a table of 64-bit words, and each key sets three bits in one word. The false positive rate ranges
# from about 1% at the minimum number of keys per word to about a third at the maximum.
_FILTER_ROW_BYTES = 24
_FEWEST_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 24


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame | Measured,
    keys: Sequence[str],
    how: JoinKind = "left",
) -> DataFrame:
    """Join ``facts`` to a lookup table with at most one row per key, using null-safe equality.

    A lookup whose measured size fits the broadcast limit is broadcast. Otherwise, facts with hot keys are
    broadcast-joined to their few lookup rows, and only the evenly distributed remainder is shuffled. A stream's hot
    keys cannot be detected in advance, so all its keys are salted and the lookup is replicated for each salt value.
    """
    lookup = measure(lookup)
    if lookup.fits_broadcast:
        return _join(facts, F.broadcast(lookup.frame), keys, how)
    if facts.isStreaming:
        salt_col = unique_column_name(facts, "_salt")
        salted_lookup = lookup.frame.withColumn(
            salt_col, F.explode(F.lit(list(range(_STREAM_SALT_BUCKETS))))
        )
        salted_facts = facts.withColumn(
            salt_col, F.spark_partition_id() % _STREAM_SALT_BUCKETS
        )
        return _join(
            salted_facts, salted_lookup.hint("merge"), [*keys, salt_col], how
        ).drop(salt_col)

    sort_merge_lookup = lookup.frame.hint("merge")
    key_hash = _key_hash(facts, keys)
    frequent_hashes = frequent_items(
        facts.select(key_hash.alias("_hot")),
        [],
        "_hot",
        _HOT_KEY_FRACTION,
        _HOT_KEY_FRACTION / 2,
    )
    hot_hashes = measure(frequent_hashes.select("_hot"))
    if hot_hashes.rows == 0:
        return _join(facts, sort_merge_lookup, keys, how)

    def filter_by_hot_keys(df: DataFrame, join_type: JoinKind) -> DataFrame:
        hash_col = unique_column_name(df, "_hot")
        return df.join(
            F.broadcast(hot_hashes.frame.toDF(hash_col)),
            key_hash == F.col(hash_col),
            join_type,
        )

    hot_joined = _join(
        filter_by_hot_keys(facts, "semi"),
        F.broadcast(filter_by_hot_keys(lookup.frame, "semi")),
        keys,
        how,
    )
    return hot_joined.unionByName(
        _join(filter_by_hot_keys(facts, "anti"), sort_merge_lookup, keys, how)
    )


def join_sparse(
    facts: DataFrame,
    lookup: DataFrame | Measured,
    keys: Sequence[str],
    how: JoinKind = "left",
) -> DataFrame:
    """Return the same result as ``join_lookup``, with less shuffling for wide fact tables with many unmatched rows.

    If the lookup is too large to broadcast, a Bloom filter of its keys is broadcast instead, capped at the same size
    limit. Facts rejected by the filter skip the shuffle. Falls back to ``join_lookup`` if the lookup has too many keys
    for the filter.
    """
    lookup = measure(lookup)
    max_words = get_size_limit(facts.sparkSession, BROADCAST_BYTES) // _FILTER_ROW_BYTES
    num_words = min(lookup.rows // _FEWEST_KEYS_PER_WORD + 1, max_words)
    if lookup.fits_broadcast or lookup.rows > num_words * _MOST_KEYS_PER_WORD:
        return join_lookup(facts, lookup, keys, how)

    hash_col, word_col, bits_col = (
        unique_column_name(facts, name) for name in ("_hash", "_word", "_bits")
    )
    word_index = F.pmod(hash_col, F.lit(num_words))
    one = F.lit(1).cast("bigint")
    bit_positions = (
        (F.shiftrightunsigned(hash_col, shift) % 64).cast("int")
        for shift in (46, 52, 58)
    )
    first_bit, second_bit, third_bit = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    key_hash = _key_hash(facts, keys).alias(hash_col)
    bloom_filter = checkpoint(
        lookup.frame.select(key_hash)
        .groupBy(word_index.alias(word_col))
        .agg(F.bit_or(mask).alias(bits_col))
    )

    probed = facts.select("*", key_hash).join(
        F.broadcast(bloom_filter), word_index == F.col(word_col), "left"
    )
    might_match = F.col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    candidates, unmatched = (
        probed.filter(condition).drop(hash_col, word_col, bits_col)
        for condition in (might_match, ~might_match)
    )
    joined = join_lookup(candidates, lookup, keys, how)
    return (
        joined
        if how in ("inner", "semi")
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def join_many_to_one(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join an external lookup table without dropping or duplicating fact rows.

    Raises ``DuplicateKeyError`` if the lookup has duplicate join keys.
    """
    measured_lookup = measure(lookup)
    duplicate_keys = (
        measured_lookup.frame.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > 1)
    )
    examples = duplicate_keys.select(*keys).orderBy(*keys).take(_MAX_KEYS_IN_MESSAGE)
    if examples:
        raise DuplicateKeyError(
            f"the lookup repeats keys, such as {[row.asDict() for row in examples]}"
        )
    return join_lookup(facts, measured_lookup, keys)


def with_group_aggregates(
    table: Measured, keys: Sequence[str], **aggregates: Column
) -> Measured:
    """Add group-level aggregates to each row, using a window for small tables and an aggregate and join otherwise."""
    if not keys:
        global_aggregates = {
            name: table.frame.agg(expr).scalar() for name, expr in aggregates.items()
        }
        return table.derive(table.frame.withColumns(global_aggregates))
    if table.fits_one_task:
        window = Window.partitionBy(*keys)
        return table.derive(
            table.frame.withColumns(
                {name: expr.over(window) for name, expr in aggregates.items()}
            )
        )
    per_group = table.frame.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return table.derive(join_lookup(table.frame, per_group, keys))


def _key_hash(facts: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys using the fact table's types, so hashes match even if the lookup has narrower types."""
    return F.xxhash64(
        *(F.col(key).try_cast(facts.schema.toNullable()[key].dataType) for key in keys)
    )


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: JoinKind
) -> DataFrame:
    key_aliases = {key: unique_column_name(left, f"_lookup_{key}") for key in keys}
    join_condition = reduce(
        operator.and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
