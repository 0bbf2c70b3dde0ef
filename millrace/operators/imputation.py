"""Group-median imputation of missing numeric values."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import join_lookup
from millrace.operators.order_statistics import weighted_quantiles
from millrace.operators.quantiles import count_values, group_quantiles_from_counts
from millrace.workspace import Measured, run_concurrently, measure


@dataclass(frozen=True)
class MedianImputer:
    """A fitted imputer that fills nulls in ``column`` with the median of the row's ``key`` group, or ``fallback``.

    ``medians`` has the columns ``key`` and ``group_median``. It is not collected, as the number of groups is unbounded.
    """

    key: str
    column: str
    medians: Measured
    fallback: float | None

    def explain(self, df: DataFrame) -> DataFrame:
        """Impute the column, and add ``group_median`` and ``filled_from`` ('own', 'group' or 'fallback')."""
        value = F.col(self.column)
        median = F.col("group_median")
        return join_lookup(df, self.medians, [self.key]).withColumns(
            {
                self.column: F.coalesce(value, median, F.lit(self.fallback)),
                "filled_from": F.when(value.isNotNull(), "own")
                .when(median.isNotNull(), "group")
                .otherwise("fallback"),
            }
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute the column, using the fallback for null keys, unseen keys and all-null groups."""
        return self.explain(df).drop("group_median", "filled_from")


def fit_median_imputer(df: DataFrame, key: str, column: str) -> MedianImputer:
    """Fit a group-median imputer in a single scan of ``df``, with the overall median as the fallback."""
    return fit_median_imputer_from_counts(count_values(df, [key], column), key, column)


def fit_median_imputer_from_counts(
    counts: Measured, key: str, column: str, fallback_after_fill: bool = False
) -> MedianImputer:
    """Fit an imputer from the number of ``rows`` per key and value.

    The fallback is the median of the observed values or, with ``fallback_after_fill``, the median after imputing
    group medians. The two can differ when missing values are unevenly distributed across groups.
    """

    def compute_group_medians() -> Measured:
        keyed_counts = counts.derive(counts.frame.filter(F.col(key).isNotNull()))
        return measure(
            group_quantiles_from_counts(
                keyed_counts, [key], column, {"group_median": 0.5}
            )
        )

    def compute_overall_median(df: DataFrame) -> float | None:
        return weighted_quantiles(counts.derive(df), [column], [0.5])[column][0]

    if fallback_after_fill:
        medians = compute_group_medians()
        fallback = compute_overall_median(
            MedianImputer(key, column, medians, None).apply(counts.frame)
        )
    else:
        medians, fallback = run_concurrently(
            counts.frame.sparkSession,
            compute_group_medians,
            lambda: compute_overall_median(counts.frame),
        )
    return MedianImputer(key, column, medians, fallback)
