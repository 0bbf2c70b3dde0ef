"""Exact column quantiles, computed without sorting or shuffling the rows.

Spark's ``percentile`` collects every distinct value in one task. Here the first scan builds a histogram of narrow
buckets, which identifies the bucket containing each requested rank. Later scans split only those buckets, until each
holds a single value. That takes two scans for millions of rows and three for hundreds of billions. Only per-bucket
aggregates leave the executors, and the number of buckets is bounded regardless of the row count.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import Literal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.errors import InputError
from millrace.functions.names import column
from millrace.functions.numeric import finite
from millrace.operators.reshape import dataframe_from_rows
from millrace.workspace import Measured

QuantileRule = Literal["linear", "nearest"]

_BUCKETS_PER_DOUBLING = 64
# The smallest positive double is 2^-1074, so this offset makes the bucket ID of every magnitude positive.
_BUCKET_OFFSET = 1075 * _BUCKETS_PER_DOUBLING

# Maximum number of buckets split per scan, and the approximate total number of resulting sub-buckets.
_BUCKETS_PER_SCAN = 1 << 10
_PIECES_PER_SCAN = 1 << 17

_BUCKET_SCHEMA = "series int, magnitude int, low double, high double, rows long"


def magnitude_bucket(value: Column) -> Column:
    """Map finite doubles to about 270,000 order-preserving log-scale buckets, each 1% wide. Null maps to 0."""
    abs_bucket = F.floor(F.log2(F.abs(value)) * _BUCKETS_PER_DOUBLING) + _BUCKET_OFFSET
    return F.coalesce((F.signum(value) * abs_bucket).cast("int"), F.lit(0))


class SortedColumn:
    """A histogram-based view of a column's sorted values. Ranks are zero-based.

    A lookup inside a bucket with multiple distinct values returns an estimate and records the bucket in
    ``doubtful``; ``query_order_statistics`` then splits that bucket and reruns the query.
    """

    def __init__(self, buckets: pd.DataFrame):
        self._labels = buckets.index
        self._lows = buckets["low"].to_numpy()
        self._highs = buckets["high"].to_numpy()
        self._starts = np.concatenate([[0], buckets["rows"].cumsum()])
        self.doubtful: set[int] = set()

    def __len__(self) -> int:
        return int(self._starts[-1])

    def value_at(self, rank: int) -> float:
        """Return the value at the given rank."""
        low, high, ranks = self._look_into(
            self._starts.searchsorted(rank, side="right") - 1
        )
        return low + (high - low) * ((rank - ranks.start) / len(ranks))

    def ranks_between(self, low: float, high: float) -> range:
        """Return the ranks of the values between ``low`` and ``high``, inclusive."""
        return range(
            self._count_below(low), self._count_below(math.nextafter(high, math.inf))
        )

    def quantile(
        self, level: float, rule: QuantileRule = "linear", among: range | None = None
    ) -> float | None:
        """Return a quantile over all values or over the rank range ``among``, or None if there are no values.

        The quantile is at sorted position (n - 1) * level. The 'linear' rule interpolates between the adjacent
        values, and 'nearest' rounds the position half up.
        """
        if not 0 <= level <= 1:
            raise ValueError(
                f"a quantile's level must lie between 0 and 1, not {level}"
            )
        ranks = range(len(self)) if among is None else among
        if not ranks:
            return None
        position = (len(ranks) - 1) * level
        if rule == "nearest":
            position = math.floor(position + 0.5)
        lower = self.value_at(ranks[math.floor(position)])
        upper = self.value_at(ranks[math.ceil(position)])
        return (
            lower
            if lower == upper
            else lower * (1 - position % 1) + upper * (position % 1)
        )

    def _count_below(self, bound: float) -> int:
        bucket_idx = self._highs.searchsorted(bound)
        if bucket_idx == len(self._highs) or bound <= self._lows[bucket_idx]:
            return int(self._starts[bucket_idx])
        low, high, ranks = self._look_into(bucket_idx)
        return ranks.start + int(len(ranks) * ((bound - low) / (high - low)))

    def _look_into(self, bucket_idx: int) -> tuple[float, float, range]:
        low = float(self._lows[bucket_idx])
        high = float(self._highs[bucket_idx])
        if low < high:
            self.doubtful.add(self._labels[bucket_idx])
        return low, high, range(self._starts[bucket_idx], self._starts[bucket_idx + 1])


def query_order_statistics[Answer](
    frame: DataFrame,
    columns: Mapping[str, Column],
    query_fn: Callable[[dict[str, SortedColumn]], Answer],
    weight: Column | None = None,
) -> Answer:
    """Evaluate an exact query over the sorted finite values of the given columns. All columns share each scan.

    ``query_fn`` is called after every scan, so it must have no side effects. Even a query whose later lookups depend
    on earlier ones needs few scans, because the estimates identify most of the required buckets up front.
    ``weight`` is the number of rows that each input row represents.
    """
    values = frame.select(
        F.posexplode(F.array(*map(finite, columns.values()))).alias("series", "value"),
        (F.lit(1) if weight is None else weight).alias("weight"),
    ).withColumn("magnitude", magnitude_bucket(F.col("value")))
    buckets = _count_cells(values.where(F.col("value").isNotNull()))
    while True:
        buckets = buckets.sort_values(["series", "low"], ignore_index=True)
        views = {
            name: SortedColumn(buckets[buckets["series"] == series])
            for series, name in enumerate(columns)
        }
        result = query_fn(views)
        unresolved = sorted(
            label for view in views.values() for label in view.doubtful
        )[:_BUCKETS_PER_SCAN]
        if not unresolved:
            return result
        buckets = pd.concat(
            [buckets.drop(unresolved), _split_buckets(values, buckets.loc[unresolved])]
        )


def column_quantiles(
    frame: DataFrame,
    col_names: Sequence[str],
    levels: Sequence[float],
    rule: QuantileRule = "linear",
    weight: Column | None = None,
) -> dict[str, list[float | None]]:
    """Compute exact quantiles for each numeric column, ignoring nulls, NaN and infinities.

    A column with no finite values gets None for every level.
    """

    def compute_quantiles(
        columns: dict[str, SortedColumn],
    ) -> dict[str, list[float | None]]:
        return {
            name: [values.quantile(level, rule) for level in levels]
            for name, values in columns.items()
        }

    return query_order_statistics(
        frame, {name: column(name) for name in col_names}, compute_quantiles, weight
    )


def weighted_quantiles(
    counts: Measured, col_names: Sequence[str], levels: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute ``column_quantiles`` for a frequency table, weighted by its ``rows`` column.

    If the table's measured size fits in one task, use Spark's built-in ``percentile``, which needs a single pass.
    """
    if not counts.fits_one_task:
        return column_quantiles(counts.frame, col_names, levels, weight=F.col("rows"))
    agg_df = counts.frame.agg(
        *(
            F.percentile(finite(column(name)), list(levels), F.col("rows"))
            for name in col_names
        )
    )
    return {
        name: values or [None] * len(levels)
        for name, values in zip(col_names, agg_df.first())
    }


def _split_buckets(values: DataFrame, buckets: pd.DataFrame) -> pd.DataFrame:
    """Split each bucket by distinct value if it has few rows, or into equal-width sub-buckets otherwise."""
    num_splits = _PIECES_PER_SCAN // len(buckets)
    buckets_df = F.broadcast(
        dataframe_from_rows(
            values.sparkSession, _BUCKET_SCHEMA, buckets.itertuples(index=False)
        )
    )
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    matched_df = values.join(buckets_df, ["series", "magnitude"]).where(
        value.between(low, high)
    )
    split_key = F.when(F.col("rows") <= num_splits, value).otherwise(
        F.floor((value - low) / (high - low) * num_splits)
    )
    sub_buckets = _count_cells(matched_df, low.alias("cell_low"), split_key)
    if sub_buckets["rows"].sum() != buckets["rows"].sum():
        raise InputError("the table changed while its quantiles were being computed")
    return sub_buckets


def _count_cells(values: DataFrame, *finer_keys: Column) -> pd.DataFrame:
    counts = values.groupBy("series", "magnitude", *finer_keys).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("weight").alias("rows"),
    )
    return (
        counts.select("series", "magnitude", "low", "high", "rows")
        .toArrow()
        .to_pandas()
    )
