"""Aggregations for exploratory charts: histogram, density curve, box plot, correlations and monthly series."""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.numeric import finite, total
from millrace.functions.temporal import month_start
from millrace.operators.joins import join_lookup, with_group_aggregates
from millrace.operators.order_statistics import SortedColumn, query_order_statistics
from millrace.operators.outliers import IQR_FACTOR
from millrace.operators.quantiles import (
    QUARTILES,
    count_values,
    group_quantiles,
    quantile,
    rank_values,
)
from millrace.operators.reshape import dataframe_from_rows, pad_missing_groups
from millrace.workspace import checkpoint

BINS = 30
GRID_POINTS = 200

# A Gaussian kernel underflows to exactly 0 this many bandwidths from its centre.
_KERNEL_RADIUS = 39
# This cell width and number of series terms give every kernel value to full double precision.
_CELLS_PER_BANDWIDTH = 64
_SERIES_TERMS = 13


class Extent(NamedTuple):
    """The count, range and sample standard deviation of a column's finite values."""

    n: int
    low: float | None
    high: float | None
    deviation: float | None

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Extent":
        value = finite(F.col(column))
        return cls(
            *df.agg(
                F.count(value), F.min(value), F.max(value), F.stddev_samp(value)
            ).first()
        )


def histogram(
    df: DataFrame, column: str, bins: int = BINS, extent: Extent | None = None
) -> DataFrame:
    """Count values in equal-width bins from the minimum to the maximum; the last bin includes its upper edge.

    Empty bins are included. If all values are equal, the bins span a unit interval centred on that value. The result
    is empty if there are no finite values.
    """
    n, low, high, _ = extent or Extent.of(df, column)
    if n == 0:
        return dataframe_from_rows(
            df.sparkSession,
            "bin_no int, bin_start double, bin_end double, count bigint",
            [],
        )
    if low == high:
        low, high = low - 0.5, high + 0.5

    def bin_edge(index: Column) -> Column:
        return low + index * (high - low) / bins

    # Floating-point division can round a value into an adjacent bin, so correct it against the reported edges.
    value = finite(F.col(column))
    approx_bin = F.floor(F.try_divide(value - low, F.lit(high - low)) * bins).cast(
        "int"
    )
    exact_bin = (
        approx_bin
        + 1
        - (value < bin_edge(approx_bin)).cast("int")
        + (value >= bin_edge(approx_bin + 1)).cast("int")
    )
    binned = df.filter(value.isNotNull()).select(
        F.least(exact_bin, F.lit(bins)).alias("bin_no"), column
    )
    counts = (
        pad_missing_groups(binned, "bin_no", range(1, bins + 1))
        .groupBy("bin_no")
        .agg(F.count(column).alias("count"))
    )
    bin_no = F.col("bin_no")
    return counts.select(
        bin_no,
        bin_edge(bin_no - 1).alias("bin_start"),
        bin_edge(bin_no).alias("bin_end"),
        "count",
    )


def kernel_density(
    df: DataFrame,
    column: str,
    num_points: int = GRID_POINTS,
    bins: int = BINS,
    extent: Extent | None = None,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate on an evenly spaced grid, using Scott's rule for the bandwidth.

    To avoid evaluating every row at every grid point, rows are aggregated into the series coefficients of narrow
    cells, as in the fast Gauss transform (Greengard and Strain, 1991). The result is exact up to rounding.
    ``scaled_count`` is the density scaled to overlay a histogram with ``bins`` bins. The result is empty if the
    column has fewer than two distinct finite values.
    """
    n, low, high, stddev = extent or Extent.of(df, column)
    if n < 2 or low == high:
        return dataframe_from_rows(
            df.sparkSession,
            "point_no int, grid_value double, density double, scaled_count double",
            [],
        )
    bandwidth = stddev * n**-0.2
    grid_step = (high - low) / (num_points - 1) / bandwidth

    coefficients = _gauss_coefficients(df, (finite(F.col(column)) - low) / bandwidth)
    centre = F.col("centre")
    point_no = F.col("point_no")
    first_point = F.greatest(
        F.floor((centre - _KERNEL_RADIUS) / grid_step) + 1, F.lit(1)
    ).cast("int")
    last_point = F.least(
        F.ceil((centre + _KERNEL_RADIUS) / grid_step) + 1, F.lit(num_points)
    ).cast("int")
    cell_points = coefficients.withColumn(
        "point_no", F.explode(F.sequence(first_point, last_point))
    )

    distance = F.col("distance")
    series = F.lit(0.0)
    for power in reversed(range(_SERIES_TERMS)):
        series = series * distance + F.col(f"term_{power}")
    contributions = cell_points.withColumn(
        "distance", (point_no - 1) * grid_step - centre
    ).select(point_no, (series * F.exp(-distance * distance / 2)).alias("mass"))
    density = total("mass") / (n * bandwidth * math.sqrt(2 * math.pi))
    curve = (
        pad_missing_groups(contributions, "point_no", range(1, num_points + 1))
        .groupBy(point_no)
        .agg(density.alias("density"))
    )
    return curve.select(
        point_no,
        (low + (point_no - 1) * (high - low) / (num_points - 1)).alias("grid_value"),
        "density",
        (F.col("density") * n * (high - low) / bins).alias("scaled_count"),
    )


def _gauss_coefficients(df: DataFrame, position: Column) -> DataFrame:
    """Sum exp(-t^2/2) * t^k / k! per cell for each power k, where t is a value's offset from the cell's centre."""
    positions = df.select(position.alias("position")).dropna()
    centre = F.rint(F.col("position") * _CELLS_PER_BANDWIDTH) / _CELLS_PER_BANDWIDTH
    offsets = positions.select(
        centre.alias("centre"), (F.col("position") - centre).alias("offset")
    )
    offset = F.col("offset")
    term, agg_exprs = F.exp(-offset * offset / 2), []
    for power in range(_SERIES_TERMS):
        agg_exprs.append((F.sum(term) / math.factorial(power)).alias(f"term_{power}"))
        term = term * offset
    return offsets.groupBy("centre").agg(*agg_exprs)


def box_summary(
    df: DataFrame,
    key: str,
    column: str,
    iqr_factor: float = IQR_FACTOR,
    values_repeat: bool = False,
) -> DataFrame:
    """Compute box plot statistics for each non-null ``key``: exact quartiles, whiskers and outlier counts.

    Whiskers are the most extreme values within the IQR bounds. ``values_repeat`` only affects the query plan: if true,
    one scan shuffles every distinct value, which suits low-cardinality columns such as prices; otherwise three scans
    shuffle very little data.
    """
    values = df.filter(F.col(key).isNotNull()).select(
        key, finite(F.col(column)).alias("value")
    )
    if values_repeat:
        counts = count_values(values, [key], "value")
        ranked = rank_values(counts.derive(counts.frame.dropna()), [key], "value")
        quartiles = {
            name: quantile("value", level) for name, level in QUARTILES.items()
        }
        with_quartiles = with_group_aggregates(ranked, [key], **quartiles).frame
    else:
        non_null = values.dropna().withColumn("rows", F.lit(1))
        with_quartiles = join_lookup(
            non_null, group_quantiles(values, [key], "value", QUARTILES), [key]
        )

    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    lower = q1 - iqr_factor * (q3 - q1)
    upper = q3 + iqr_factor * (q3 - q1)
    inlier = F.when(value.between(lower, upper), value)
    return with_quartiles.groupBy(key).agg(
        F.sum("rows").alias("n"),
        *(F.max(name).alias(name) for name in QUARTILES),
        F.min(inlier).alias("whisker_low"),
        F.max(inlier).alias("whisker_high"),
        total(F.when(value < lower, F.col("rows"))).alias("low_outliers"),
        total(F.when(value > upper, F.col("rows"))).alias("high_outliers"),
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of columns, using pairwise-complete rows.

    The coefficient is null if either column is constant on those rows. All pairs are computed in a single scan.
    """
    pairs = list(combinations_with_replacement(columns, 2))
    values = {name: finite(F.col(name)) for name in columns}
    points = F.array(
        *(F.struct(values[a].alias("x"), values[b].alias("y")) for a, b in pairs)
    )
    complete_pairs = (
        df.select(F.posexplode(points).alias("pair", "point"))
        .select("pair", "point.*")
        .dropna()
    )

    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    stats = complete_pairs.groupBy("pair").agg(
        F.count("*").alias("rows"), F.when(has_variance, pearson).alias("pearson")
    )
    per_pair = (
        pad_missing_groups(stats, "pair", range(len(pairs)))
        .groupBy("pair")
        .agg(total("rows").alias("pair_count"), F.max("pearson").alias("pearson"))
    )
    a, b = (F.lit(list(names))[F.col("pair")] for names in zip(*pairs))
    symmetric_pairs = F.array(
        *(
            F.struct(x.alias("column_a"), y.alias("column_b"))
            for x, y in ((a, b), (b, a))
        )
    )
    pearson = F.col("pearson")
    correlation = F.when((a == b) | (F.abs(pearson) > 1), F.signum(pearson)).otherwise(
        pearson
    )
    return per_pair.select(
        F.inline(F.array_distinct(symmetric_pairs)),
        "pair_count",
        correlation.alias("correlation"),
    )


def monthly_series(df: DataFrame, timestamp_col: str, column: str) -> DataFrame:
    """Compute a column's ``total`` and ``count`` per ``month_start``, filling gaps in the series with 0."""
    value = finite(F.col(column))
    by_month = df.groupBy(month_start(F.col(timestamp_col)).alias("month_start"))
    monthly_totals = checkpoint(
        by_month.agg(F.sum(value).alias("total"), F.count(value).alias("count"))
    )
    month_range = F.sequence(
        F.min("month_start"), F.max("month_start"), F.expr("INTERVAL 1 MONTH")
    )
    calendar = monthly_totals.agg(month_range.alias("span")).select(
        F.explode("span").alias("month_start")
    )
    return (
        monthly_totals.dropna(subset=["month_start"])
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy("month_start")
        .agg(total("total").alias("total"), total("count").alias("count"))
    )


def quantile_table(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = (0, 25, 50, 75, 100),
) -> DataFrame:
    """Compute each column's exact percentiles with both linear and nearest interpolation."""

    def build_rows(sorted_columns: dict[str, SortedColumn]) -> list[tuple]:
        return [
            (
                name,
                pct,
                len(values),
                values.quantile(pct / 100),
                values.quantile(pct / 100, "nearest"),
            )
            for name, values in sorted_columns.items()
            for pct in percentiles
        ]

    rows = query_order_statistics(
        df, {name: F.col(name) for name in columns}, build_rows
    )
    schema = "column_name string, pct int, value_count bigint, linear_value double, nearest_value double"
    return dataframe_from_rows(df.sparkSession, schema, rows)
