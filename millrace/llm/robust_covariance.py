"""Minimum covariance determinant (MCD) estimates of center and scatter, fitted per group without sampling.

A group's estimate is the mean and covariance of the fraction of its rows whose covariance has the smallest
determinant. It is approximated with concentration steps (Rousseeuw and Van Driessen, 1999): select the rows closest to
the current estimate and refit on them. Each step is one aggregation. Rows are aggregated into narrow distance bins
(shells) and the closest bins are retained, so a group's rows are never sorted or collected in a single task.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import lengths_to_offsets, offsets_to_row_indices, row_sums
from millrace.operators.joins import join_lookup
from millrace.workspace import Measured, measure

_ESTIMATE_SCHEMA = (
    "fitted_rows bigint, center array<double>, whitening array<double>, log_det double"
)

# Bins per unit of ln(1 + squared distance), and the index of the overflow bin that holds all larger distances.
_SHELLS_PER_LOG, _LAST_SHELL = 16, 160
_GROUPS_PER_TASK = 1_000
_LOG_DET_TOLERANCE = 0.01


def fit_mcd(
    df: DataFrame,
    keys: Sequence[str],
    dimensions: int,
    support: float = 2 / 3,
    max_steps: int = 20,
) -> Measured:
    """Estimate each group's ``center`` and ``whitening`` matrix, the inverse lower Cholesky factor of its scatter.

    ``df`` must contain the key columns and ``vector``, and is scanned once per step. Each scatter matrix is regularized
    by adding the identity, so it stays invertible when most rows are identical. Scale the vector so that a difference
    of 1 is negligible. ``support`` is the fraction of rows used for the estimate; the rest may be outliers. Iteration
    stops once no determinant decreases by more than 1%.
    """
    vector = [F.col("vector")[axis] for axis in range(dimensions)]
    products = [
        vector[row] * vector[column] for row, column in _lower_triangle(dimensions)
    ]
    moments = F.array(
        F.count("*").cast("double"), *map(F.sum, vector), *map(F.sum, products)
    )
    distance_bin = F.least(
        F.floor(F.log1p(squared_distance(vector)) * _SHELLS_PER_LOG), F.lit(_LAST_SHELL)
    )
    c_step = partial(
        _concentration_step,
        dimensions,
        support,
        _consistency_factor(dimensions, support),
    )

    estimates = measure(
        df.groupBy(*keys).agg(
            F.array(*map(F.avg, vector)).alias("center"),
            F.lit(
                [float(row == column) for row, column in _lower_triangle(dimensions)]
            ).alias("whitening"),
            F.lit(math.inf).alias("log_det"),
        )
    )
    n_partitions = max(1, math.ceil(estimates.rows / _GROUPS_PER_TASK))
    for _ in range(max_steps):
        binned_df = (
            join_lookup(df, estimates, keys, "inner")
            .groupBy(
                *keys,
                F.col("log_det").alias("earlier_log_det"),
                distance_bin.alias("shell"),
            )
            .agg(moments.alias("moments"))
            .groupBy(*keys, "earlier_log_det")
            .agg(
                F.sort_array(F.collect_list(F.struct("shell", "moments")))[
                    "moments"
                ].alias("shells")
            )
        )
        schema = f"{binned_df.drop('shells').schema.toNullable().toDDL()}, {_ESTIMATE_SCHEMA}"
        estimates = measure(binned_df.coalesce(n_partitions).mapInArrow(c_step, schema))
        if estimates.frame.filter(
            F.col("earlier_log_det") - F.col("log_det") > _LOG_DET_TOLERANCE
        ).isEmpty():
            break
    return estimates.derive(estimates.frame.drop("earlier_log_det"))


def squared_distance(
    vector: Sequence[Column], estimate: Column | None = None
) -> Column:
    """Return the squared Mahalanobis distance from ``estimate``, whose fields default to top-level columns."""
    center, whitening = (
        F.col(name) if estimate is None else estimate[name]
        for name in ("center", "whitening")
    )
    centered = [value - center[axis] for axis, value in enumerate(vector)]
    whitened = [F.lit(0.0)] * len(vector)
    for index, (row, column) in enumerate(_lower_triangle(len(vector))):
        whitened[row] += whitening[index] * centered[column]
    return sum(F.pow(value, 2) for value in whitened)


def chi_square_quantile(tail_prob: float, dof: int) -> float:
    """Find the chi-square quantile with upper-tail probability ``tail_prob`` by bisection."""
    low, high = 0.0, 2_000.0 + 10 * dof
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_tail(middle, dof) > tail_prob
            else (low, middle)
        )
    return high


def _chi_square_tail(x: float, dof: int) -> float:
    """Compute the chi-square survival function using the finite series for integer degrees of freedom."""
    half_x, is_odd = x / 2, dof % 2
    powers = (i + is_odd / 2 for i in range(dof // 2))
    terms = (
        math.exp(power * math.log(half_x) - half_x - math.lgamma(power + 1))
        for power in powers
    )
    return is_odd * math.erfc(math.sqrt(half_x)) + sum(terms)


def _lower_triangle(dimensions: int) -> list[tuple[int, int]]:
    return [(row, column) for row in range(dimensions) for column in range(row + 1)]


def _consistency_factor(dimensions: int, support: float) -> float:
    """Return the factor that corrects the downward bias of a Gaussian covariance fitted on only the closest rows."""
    return support / (
        1
        - _chi_square_tail(chi_square_quantile(1 - support, dimensions), dimensions + 2)
    )


def _concentration_step(
    dimensions: int,
    support: float,
    consistency: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Refit each group from its distance bins, ordered closest first. The boundary bin gets a fractional weight."""
    lower = np.tril_indices(dimensions)
    for batch in batches:
        offsets = lengths_to_offsets(batch["shells"].value_lengths().to_numpy())
        bin_moments = (
            batch["shells"].flatten().flatten().to_numpy().reshape(offsets[-1], -1)
        )
        group_ids = offsets_to_row_indices(offsets)
        counts = bin_moments[:, 0]
        group_sizes = row_sums(counts, offsets)
        preceding_counts = (
            np.cumsum(counts)
            - counts
            - (np.cumsum(group_sizes) - group_sizes)[group_ids]
        )
        bin_weights = np.clip(
            (np.ceil(support * group_sizes)[group_ids] - preceding_counts) / counts,
            0,
            1,
        )
        sums = row_sums(bin_moments * bin_weights[:, None], offsets)
        centers, products = np.split(sums[:, 1:] / sums[:, :1], [dimensions], axis=1)

        scatter = np.zeros((batch.num_rows, dimensions, dimensions))
        scatter[:, *lower] = consistency * (
            products - centers[:, lower[0]] * centers[:, lower[1]]
        )
        cholesky_factor = np.linalg.cholesky(scatter + np.eye(dimensions))
        estimate = {
            "fitted_rows": group_sizes.astype(np.int64),
            "center": list(centers),
            "whitening": list(np.linalg.inv(cholesky_factor)[:, *lower]),
            "log_det": 2
            * np.log(np.diagonal(cholesky_factor, axis1=1, axis2=2)).sum(axis=1),
        }
        yield pa.record_batch(
            {name: batch[name] for name in batch.column_names if name != "shells"}
            | estimate
        )
