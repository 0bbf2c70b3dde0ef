"""Exact-size train/test splits that are independent of row order and file layout, and class weights.

Each row gets a seeded hash of its unique key, and the rows with the smallest hashes are held out. The cutoff is an
order statistic of the hashes, so the rows are neither sorted nor shuffled, and recomputed tasks are deterministic.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import column
from millrace.operators.order_statistics import SortedColumn, query_order_statistics

SEED = 42
TEST_FRACTION = Fraction(1, 5)

# A double represents integers of up to 53 bits exactly.
_SURPLUS_HASH_BITS = 11


def ensure_key_column(frame: DataFrame, key: str) -> DataFrame:
    """Add ``key`` as a surrogate key if the column is missing. Materialize the result to keep the IDs stable."""
    return (
        frame
        if key in frame.columns
        else frame.withColumn(key, F.monotonically_increasing_id())
    )


def random_split(
    frame: DataFrame, key: str, share: Fraction = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column: 'test' for a random ``share`` of the rows, rounded up, and 'train' for the rest."""
    return _assign_split(frame, key, [F.lit(True)], share, seed)


def stratified_split(
    frame: DataFrame,
    key: str,
    label: str,
    classes: Sequence[Any] = (1, 0),
    share: Fraction = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Split like ``random_split``, preserving the proportion of each class in the test set to within one row."""
    return _assign_split(
        frame, key, [column(label) == value for value in classes], share, seed
    )


def get_train_set(split_df: DataFrame) -> DataFrame:
    """Return the training rows, without the ``split`` column."""
    return split_df.filter(F.col("split") == "train").drop("split")


def get_test_set(split_df: DataFrame) -> DataFrame:
    """Return the test rows, without the ``split`` column."""
    return split_df.filter(F.col("split") == "test").drop("split")


def _assign_split(
    frame: DataFrame, key: str, strata: Sequence[Column], share: Fraction, seed: int
) -> DataFrame:
    key_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), column(key)), _SURPLUS_HASH_BITS
    ).cast("double")
    hashes = {
        str(i): F.when(in_stratum, key_hash) for i, in_stratum in enumerate(strata)
    }

    def find_cutoffs(
        sorted_hashes: dict[str, SortedColumn],
    ) -> dict[str, tuple[int, float, range]]:
        quotas = zip(
            sorted_hashes,
            _allocate_test_counts(
                [len(values) for values in sorted_hashes.values()], share
            ),
        )
        cutoffs = {
            name: (quota, sorted_hashes[name].value_at(quota - 1))
            for name, quota in quotas
            if quota
        }
        return {
            name: (quota, cutoff, sorted_hashes[name].ranks_between(cutoff, cutoff))
            for name, (quota, cutoff) in cutoffs.items()
        }

    is_test = F.lit(False)
    for name, (quota, cutoff, tied_ranks) in query_order_statistics(
        frame, hashes, find_cutoffs
    ).items():
        at_cutoff = hashes[name] == cutoff
        if tied_ranks.stop > quota:
            # Hash collisions at the cutoff would exceed the quota, so break the tie by taking the smallest keys.
            test_keys_df = (
                frame.filter(at_cutoff)
                .select(column(key))
                .orderBy(column(key))
                .limit(quota - tied_ranks.start)
            )
            at_cutoff &= column(key) <= test_keys_df.agg(F.max(column(key))).first()[0]
        is_test |= (hashes[name] < cutoff) | at_cutoff
    return frame.withColumn("split", F.when(is_test, "test").otherwise("train"))


def _allocate_test_counts(stratum_sizes: Sequence[int], share: Fraction) -> list[int]:
    """Allocate test rows to strata, rounding cumulative counts half up so that the allocations sum to the total."""
    total_rows = sum(stratum_sizes)
    if total_rows == 0:
        return [0] * len(stratum_sizes)
    rate = Fraction(math.ceil(total_rows * share), total_rows)
    boundaries = [
        math.floor(cumulative * rate + Fraction(1, 2))
        for cumulative in accumulate(stratum_sizes, initial=0)
    ]
    return [end - start for start, end in pairwise(boundaries)]


def balanced_weights(
    train_df: DataFrame, label: str, classes: Sequence[Any] = (1, 0)
) -> Column:
    """Return row weights that give every class in ``train_df`` the same total weight; null for absent classes."""
    counts = train_df.agg(
        *(F.count_if(column(label) == value) for value in classes)
    ).first()
    present = {value: count for value, count in zip(classes, counts) if count}
    weights = (
        F.when(column(label) == value, sum(counts) / (len(present) * count))
        for value, count in present.items()
    )
    return F.coalesce(*weights, F.lit(None).cast("double"))
