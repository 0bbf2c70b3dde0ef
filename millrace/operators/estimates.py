"""Single-pass approximate aggregations with error bounds, built on Spark's fixed-size mergeable sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from millrace.functions.numeric import finite

RANK_ERROR = 0.001

# A theta sketch of 2^14 hashes is exact up to that many distinct values and has a standard error of 0.8% above that.
_DISTINCT_SKETCH_BITS = 14
# A frequent-items sketch with m counters over n rows has a count error of at most this factor times n/m.
_FREQUENT_ERROR_FACTOR = 3.5
# Per-task sketches are first merged in this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 64


def estimated_quantiles(
    value: Column, levels: Sequence[float], rank_error: float = RANK_ERROR
) -> Column:
    """Return an aggregate expression for an array of approximate quantiles, or null if there are no finite values.

    Each quantile's rank is off by at most ``rank_error`` times the number of values.
    """
    return F.percentile_approx(finite(value), list(levels), math.ceil(2 / rank_error))


def distinct_sketches(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute each group's exact number of ``rows`` and a theta ``sketch`` of the column's distinct non-null values.

    The sketch retains the smallest hashes, so it is unaffected by row order or duplicates.
    """
    value_hash = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    partial_sketches = _group_by_task_bucket(df, keys).agg(
        F.count("*").alias("rows"),
        F.theta_sketch_agg(value_hash, _DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    return partial_sketches.groupBy(*keys).agg(
        F.sum("rows").alias("rows"), _merged_sketch().alias("sketch")
    )


def estimated_distinct() -> Column:
    """Return an aggregate expression for the approximate distinct count across rows of ``distinct_sketches``."""
    return F.theta_sketch_estimate(_merged_sketch())


def frequent_items(
    df: DataFrame, keys: Sequence[str], item_col: str, share: float, error: float
) -> DataFrame:
    """Find the non-null items that make up at least ``share`` of each group's ``rows``, with a count ``estimate``.

    Estimates are accurate to within ``error * rows``. Items with a frequency below ``share - error`` are never reported.
    """
    # Sizing the sketch for half the error and filtering at share - error / 2 satisfies both guarantees.
    num_counters = F.lit(math.ceil(_FREQUENT_ERROR_FACTOR / (error / 2)))
    max_items = F.lit(math.ceil(1 / (share - error)))
    partial_sketches = _group_by_task_bucket(df, keys).agg(
        F.count("*").alias("rows"),
        F.call_function("approx_top_k_accumulate", F.col(item_col), num_counters).alias(
            "sketch"
        ),
    )
    # The constant key is needed when keys is empty: in a global aggregation, Spark fails to combine an empty partition.
    merged = partial_sketches.groupBy(*keys, F.lit(True)).agg(
        F.sum("rows").alias("rows"),
        F.call_function("approx_top_k_combine", F.col("sketch"), num_counters).alias(
            "sketch"
        ),
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), max_items)
    item_counts = merged.select(
        *keys, F.inline(top_items).alias(item_col, "estimate"), "rows"
    )
    return item_counts.filter(
        F.col(item_col).isNotNull()
        & (F.col("estimate") >= (share - error / 2) * F.col("rows"))
    )


def _merged_sketch() -> Column:
    return F.theta_union_agg("sketch", _DISTINCT_SKETCH_BITS)


def _group_by_task_bucket(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    return df.withColumn("_task_group", F.spark_partition_id() % _MERGE_GROUPS).groupBy(
        *keys, "_task_group"
    )
