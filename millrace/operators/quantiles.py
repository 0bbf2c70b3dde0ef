"""Exact quantiles per group, for any number of groups of any size.

Rows are aggregated to a count per group and value, which distributes a skewed group across its values. A running total
then gives each value its range of ranks, and a quantile is a weighted sum over those rows. For low-cardinality columns
such as prices, use ``count_values`` and ``group_quantiles_from_counts``, which take one scan. For high-cardinality
columns, use ``group_quantiles``, which takes an extra scan to avoid shuffling every value.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.numeric import finite
from millrace.operators.joins import join_lookup
from millrace.operators.order_statistics import magnitude_bucket
from millrace.operators.ranking import with_running_total
from millrace.workspace import Measured, measure

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def count_values(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> Measured:
    """Return one row per group and value, with its count in ``rows`` and any additional aggregates."""
    return measure(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("rows"), *aggregates)
    )


def rank_values(counts: Measured, keys: Sequence[str], value_col: str) -> Measured:
    """Add the running totals needed by ``quantile`` to the output of ``count_values``. Nulls get zero weight."""
    return with_running_total(
        counts,
        keys,
        [value_col],
        F.when(F.col(value_col).isNotNull(), F.col("rows")).otherwise(0),
    )


def quantile(value_col: str, level: float) -> Column:
    """Return an aggregate expression for a linearly interpolated quantile over the output of ``rank_values``.

    The result is null if the group has no values.
    """
    return F.sum(F.col(value_col) * _interpolation_weight(level))


def group_quantiles_from_counts(
    counts: Measured, keys: Sequence[str], value_col: str, levels: Mapping[str, float]
) -> DataFrame:
    """Compute per-group quantiles from the output of ``count_values``, with one column per named level."""
    return _aggregate_quantiles(
        rank_values(counts, keys, value_col).frame, keys, value_col, levels
    )


def group_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, levels: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles for each group that has a finite value, with one column per named level.

    The first scan ranks narrow buckets of values. The second ranks only the values in buckets that contain a quantile.
    """
    values = df.filter(finite(F.col(value_col)).isNotNull()).withColumn(
        "_cell", magnitude_bucket(F.col(value_col))
    )
    buckets = rank_values(count_values(values, keys, "_cell"), keys, "_cell")
    contains_quantile = F.coalesce(
        *map(_interpolation_weight, levels.values())
    ).isNotNull()
    target_buckets = buckets.frame.filter(contains_quantile).select(
        *keys,
        "_cell",
        F.col("weight_before").alias("_before_cell"),
        F.col("group_weight").alias("_in_group")
    )
    candidates = join_lookup(
        values, buckets.derive(target_buckets), [*keys, "_cell"], "inner"
    )
    ranked = rank_values(
        count_values(candidates, target_buckets.columns, value_col),
        target_buckets.columns,
        value_col,
    ).frame.withColumns(
        {
            "weight_before": F.col("weight_before") + F.col("_before_cell"),
            "group_weight": F.col("_in_group"),
        }
    )
    return _aggregate_quantiles(ranked, keys, value_col, levels)


def _aggregate_quantiles(
    ranked: DataFrame, keys: Sequence[str], value_col: str, levels: Mapping[str, float]
) -> DataFrame:
    return ranked.groupBy(*keys).agg(
        *(quantile(value_col, level).alias(name) for name, level in levels.items())
    )


def _interpolation_weight(level: float) -> Column:
    """Return a ranked value's interpolation weight, or null unless it is at or adjacent to the quantile's position."""
    position = (F.col("group_weight") - 1) * float(level)
    fraction = position % 1
    first_rank = F.col("weight_before")
    last_rank = F.col("weight_before") + F.col("rows") - 1
    is_lower = F.floor(position).between(first_rank, last_rank)
    is_upper = F.ceil(position).between(first_rank, last_rank)
    return (
        F.when(is_lower & is_upper, 1.0)
        .when(is_lower, 1 - fraction)
        .when(is_upper, fraction)
    )
