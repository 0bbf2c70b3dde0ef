"""Row-level reconciliation of two versions of a keyed table."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# Default tolerances for floating-point comparison.
ABSOLUTE_TOLERANCE = 1e-6
RELATIVE_TOLERANCE = 1e-5


def is_close(
    left: Column,
    right: Column,
    abs_tol: float = ABSOLUTE_TOLERANCE,
    rel_tol: float = RELATIVE_TOLERANCE,
) -> Column:
    """Check whether two numbers are both null or differ by at most ``abs_tol + rel_tol * |right|``.

    The result is never null.
    """
    return left.eqNullSafe(right) | (
        F.abs(left - right) - rel_tol * F.abs(right) <= abs_tol
    ).eqNullSafe(True)


def reconcile(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    prefixes: tuple[str, str] = ("left", "right"),
    match_null_keys: bool = True,
) -> DataFrame:
    """Compare two tables with the same columns and one row per key, using a full outer join.

    Each non-key column appears once per side, with that side's prefix. ``verdict`` is 'same', 'differs' or
    'only_<prefix>'. Floating-point columns are compared within a tolerance, all others exactly. If no key is null,
    disabling ``match_null_keys`` lets the join reuse the partitioning of inputs grouped by the same keys.
    """
    value_cols = [name for name in left.columns if name not in keys]
    left_prefix, right_prefix = prefixes

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        renamed = (
            F.col(name).alias(f"{prefix}_{name}") for name in [*keys, *value_cols]
        )
        return df.select(*renamed, F.lit(True).alias(f"_in_{prefix}"))

    def get_column_pair(name: str) -> tuple[Column, Column]:
        return F.col(f"{left_prefix}_{name}"), F.col(f"{right_prefix}_{name}")

    def values_match(name: str) -> Column:
        is_float = any(
            isinstance(df.schema[name].dataType, DoubleType | FloatType)
            for df in (left, right)
        )
        return (
            is_close(*get_column_pair(name))
            if is_float
            else F.equal_null(*get_column_pair(name))
        )

    keys_equal = F.equal_null if match_null_keys else operator.eq
    join_condition = reduce(
        operator.and_, (keys_equal(*get_column_pair(key)) for key in keys)
    )
    match_status = (
        F.when(F.col(f"_in_{right_prefix}").isNull(), f"only_{left_prefix}")
        .when(F.col(f"_in_{left_prefix}").isNull(), f"only_{right_prefix}")
        .when(reduce(operator.and_, map(values_match, value_cols), F.lit(True)), "same")
        .otherwise("differs")
    )
    return (
        prefix_columns(left, left_prefix)
        .join(prefix_columns(right, right_prefix), join_condition, "full")
        .select(
            *(F.coalesce(*get_column_pair(key)).alias(key) for key in keys),
            match_status.alias("verdict"),
            *(column for name in value_cols for column in get_column_pair(name)),
        )
    )
