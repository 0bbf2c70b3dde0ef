"""Outlier handling with IQR bounds (Tukey fences): clipping, filtering and iterative trimming."""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.numeric import finite
from millrace.operators.order_statistics import (
    QuantileRule,
    SortedColumn,
    query_order_statistics,
    column_quantiles,
)
from millrace.operators.reshape import dataframe_from_rows

IQR_FACTOR = 1.5
OUTER_QUARTILES = (0.25, 0.75)


class Fences(NamedTuple):
    """Inclusive bounds for non-outlier values. Both are None if there were no values to compute them from."""

    lower: float | None
    upper: float | None

    @classmethod
    def around(
        cls, q1: float | None, q3: float | None, iqr_factor: float = IQR_FACTOR
    ) -> "Fences":
        """Return the bounds ``iqr_factor`` interquartile ranges below ``q1`` and above ``q3``."""
        if q1 is None or q3 is None:
            return cls(None, None)
        return cls(q1 - iqr_factor * (q3 - q1), q3 + iqr_factor * (q3 - q1))

    def contains(self, value: Column) -> Column:
        """Return an in-bounds predicate that supports Parquet pushdown. Null and NaN do not match."""
        return value.between(self.lower, self.upper)

    def clip(self, value: Column) -> Column:
        """Clip outliers to the nearest bound. Unlike ``least`` and ``greatest``, this preserves nulls."""
        return (
            F.when(value < self.lower, self.lower)
            .when(value > self.upper, self.upper)
            .otherwise(value)
        )

    def verdict(self, value: Column) -> Column:
        """Classify a value as 'missing', 'low', 'high' or 'kept'."""
        status = (
            F.when(value.isNull(), "missing")
            .when(value < self.lower, "low")
            .when(value > self.upper, "high")
        )
        return status.otherwise("kept")


def compute_iqr_bounds(
    df: DataFrame,
    columns: Sequence[str],
    iqr_factor: float = IQR_FACTOR,
    rule: QuantileRule = "linear",
) -> dict[str, Fences]:
    """Compute each column's IQR bounds from its exact quartiles."""
    quartiles = column_quantiles(df, columns, OUTER_QUARTILES, rule)
    return {
        name: Fences.around(q1, q3, iqr_factor) for name, (q1, q3) in quartiles.items()
    }


def drop_outliers(
    df: DataFrame,
    column: str,
    iqr_factor: float = IQR_FACTOR,
    rule: QuantileRule = "linear",
) -> DataFrame:
    """Drop rows whose value is missing or outside the column's IQR bounds."""
    return df.filter(
        compute_iqr_bounds(df, [column], iqr_factor, rule)[column].contains(
            F.col(column)
        )
    )


def winsorize(
    df: DataFrame,
    columns: Sequence[str],
    bounds: Mapping[str, Fences] | None = None,
    flags: Mapping[str, str] | None = None,
) -> DataFrame:
    """Clip each column to its bounds, keeping every row. Bounds that are not supplied are computed from ``df``.

    ``flags`` maps a column to the name of a new boolean column indicating whether the value was clipped.
    """
    bounds = dict(bounds or {})
    if unfitted_cols := [name for name in columns if name not in bounds]:
        bounds |= compute_iqr_bounds(df, unfitted_cols)
    values = {name: finite(F.col(name)) for name in columns}
    updates = {name: bounds[name].clip(value) for name, value in values.items()}
    for name, flag_col in (flags or {}).items():
        updates[flag_col] = bounds[name].verdict(values[name]).isin("low", "high")
    return df.withColumns(updates)


def trim_until_stable(
    df: DataFrame, column: str, iqr_factor: float = IQR_FACTOR
) -> DataFrame:
    """Repeat the outlier filter until it drops no rows, and return one summary row per iteration.

    The remaining values always form a contiguous range of ranks, so all iterations run as a single order statistics
    query and no rows are copied between them.
    """
    iterations = query_order_statistics(
        df,
        {column: F.col(column)},
        lambda columns: list(_trim_iterations(columns[column], iqr_factor)),
    )
    schema = "round_no int, rows_in long, lower_fence double, upper_fence double, dropped_low long, dropped_high long"
    return dataframe_from_rows(
        df.sparkSession,
        schema,
        [(round_no, *stats) for round_no, stats in enumerate(iterations, start=1)],
    )


def _trim_iterations(
    values: SortedColumn, iqr_factor: float
) -> Iterator[tuple[int, float, float, int, int]]:
    ranks = range(len(values))
    while ranks:
        bounds = Fences.around(
            *(values.quantile(level, among=ranks) for level in OUTER_QUARTILES),
            iqr_factor,
        )
        inlier_ranks = values.ranks_between(*bounds)
        next_ranks = range(
            max(ranks.start, inlier_ranks.start), min(ranks.stop, inlier_ranks.stop)
        )
        yield len(
            ranks
        ), *bounds, next_ranks.start - ranks.start, ranks.stop - next_ranks.stop
        if next_ranks == ranks:
            return
        ranks = next_ranks
