"""Deterministic, size-bounded sampling for classifier training data."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.joins import join_lookup

_HASH_RANGE = 1 << 53


def sample_per_group(
    df: DataFrame, group_col: str, sample_key: Column, limit: int
) -> DataFrame:
    """Return up to ``limit`` rows per group with the lowest ``sample_key`` hashes, adding the hash as ``draw``.

    A prefilter downsamples each group to slightly above the limit so that no task sorts a large group. Rows with the
    same key count once, including in the prefilter, so heavily duplicated rows do not displace the others.
    """
    hashed = df.withColumn("draw", F.pmod(F.xxhash64(sample_key), F.lit(_HASH_RANGE)))
    sizes = hashed.groupBy(group_col).agg(F.count_distinct("draw").alias("group_rows"))
    cutoff = limit + 6 * math.sqrt(limit)
    filtered = join_lookup(hashed, sizes, [group_col]).filter(
        F.col("draw") / _HASH_RANGE * F.col("group_rows") < cutoff
    )
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy("draw"))
    ranked = filtered.dropDuplicates([group_col, "draw"]).withColumn(
        "place", row_number
    )
    return ranked.filter(F.col("place") <= limit).drop("group_rows", "place")


def limit_bytes_per_group(
    sample_df: DataFrame, group_col: str, max_bytes: int
) -> DataFrame:
    """Return each group's first rows, ordered by ``draw``, whose untruncated texts total at most ``max_bytes``."""
    n_bytes = F.zeroifnull(F.octet_length("text"))
    window = (
        Window.partitionBy(group_col)
        .orderBy("draw", "text")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_running_total = sample_df.filter(n_bytes <= max_bytes).withColumn(
        "total", F.sum(n_bytes).over(window)
    )
    return with_running_total.filter(F.col("total") <= max_bytes).drop("total")
