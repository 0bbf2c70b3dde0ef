"""Welch's t-test and Pearson's chi-square test. Any number of tests run in a single scan of the input.

A test that is undefined for its data returns nulls instead of failing, so the other tests are unaffected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.numeric import finite, total
from millrace.functions.tails import chi_square_upper, student_t_two_sided
from millrace.operators.crosstabs import with_expected_counts
from millrace.operators.joins import join_lookup
from millrace.operators.ranking import with_row_number
from millrace.workspace import fan_out, measure

ALPHA = 0.05


def welch_test(
    df: DataFrame,
    value_col: str,
    in_a: Column,
    in_b: Column,
    keys: Sequence[str] = (),
    alpha: float = ALPHA,
) -> DataFrame:
    """Run Welch's t-test on ``value_col`` between the cohorts ``in_a`` and ``in_b``, grouped by ``keys``.

    Returns ``n_a``, ``n_b``, ``mean_a``, ``mean_b``, ``t_statistic`` (a minus b), ``dof``, the two-sided ``p_value``
    and ``significant``. The last four are null if a cohort has fewer than two values or both have zero variance.
    """
    value = finite(F.col(value_col))
    moments = df.groupBy(*keys).agg(
        *_moments(F.when(in_a, value), "a"), *_moments(F.when(in_b, value), "b")
    )
    return _welch_test_from_moments(moments, keys, alpha)


def pairwise_welch_tests(
    df: DataFrame, value_col: str, label_col: str, alpha: float = ALPHA
) -> DataFrame:
    """Run Welch's t-test for every pair of non-null labels, output as ``<label_col>_a`` and ``<label_col>_b``.

    The input is first aggregated to one row per label. Each row is then joined by row number to the labels that sort
    after it, so the work after the scan is linear in the number of output rows.
    """
    moments = measure(
        df.dropna(subset=[label_col])
        .groupBy(label_col)
        .agg(*_moments(finite(F.col(value_col)), "a"))
    )
    side_a = with_row_number(moments, [label_col], name="place_a").withColumnRenamed(
        label_col, f"{label_col}_a"
    )
    side_b = side_a.toDF(*(name.removesuffix("_a") + "_b" for name in side_a.columns))
    later_positions = F.explode(F.sequence(F.col("place_a") + 1, F.lit(moments.rows)))
    pair_count = moments.rows * (moments.rows - 1) // 2
    pairs = fan_out(
        side_a.filter(F.col("place_a") < moments.rows), pair_count
    ).withColumn("place_b", later_positions)
    return _welch_test_from_moments(
        join_lookup(pairs, moments.derive(side_b), ["place_b"]),
        [f"{label_col}_a", f"{label_col}_b"],
        alpha,
    )


def _moments(value: Column, side: str) -> list[Column]:
    # Merging partial variances introduces floating-point error, so force a constant cohort's variance to exactly zero.
    variance = F.when(F.min(value) < F.max(value), F.var_samp(value)).when(
        F.count(value) > 1, 0.0
    )
    return [
        F.count(value).alias(f"n_{side}"),
        F.avg(value).alias(f"mean_{side}"),
        variance.alias(f"variance_{side}"),
    ]


def _welch_test_from_moments(
    moments: DataFrame, keys: Sequence[str], alpha: float
) -> DataFrame:
    se_squared_a, se_squared_b = (
        F.try_divide(f"variance_{side}", f"n_{side}") for side in "ab"
    )
    se_squared = F.nullifzero(se_squared_a + se_squared_b)
    inverse_dof = sum(
        F.try_divide((term / se_squared) ** 2, F.col(count_col) - 1)
        for term, count_col in ((se_squared_a, "n_a"), (se_squared_b, "n_b"))
    )
    test_stats = moments.select(
        *keys,
        "n_a",
        "n_b",
        "mean_a",
        "mean_b",
        finite((F.col("mean_a") - F.col("mean_b")) / F.sqrt(se_squared)).alias(
            "t_statistic"
        ),
        finite(1 / inverse_dof).alias("dof"),
    )
    return _with_significance(
        test_stats, student_t_two_sided(F.col("t_statistic"), F.col("dof")), alpha
    )


def chi_square_test(
    df: DataFrame,
    row_var: str,
    column_var: str,
    keys: Sequence[str] = (),
    alpha: float = ALPHA,
) -> DataFrame:
    """Test two categorical columns for independence, grouped by ``keys``. Rows with a null in either are excluded.

    Returns ``n``, ``chi2`` (with Yates' correction for a 2x2 table), ``dof``, ``p_value`` and ``significant``. The last
    four are null unless both columns have at least two distinct values. Empty cells contribute to the statistic
    without being materialised.
    """
    is_complete = F.col(row_var).isNotNull() & F.col(column_var).isNotNull()
    # Incomplete rows collapse into one cell with a null count, which keeps their group in the result.
    labels = [
        F.when(is_complete, F.col(name)).alias(name) for name in (row_var, column_var)
    ]
    grouped = df.select(*keys, *labels).groupBy(*keys, row_var, column_var)
    cell_counts = grouped.agg(F.nullifzero(F.count(row_var)).alias("observed"))

    observed = F.col("observed")
    expected = F.col("expected")
    n = F.col("n")
    row_total = F.col("row_total")
    column_total = F.col("column_total")
    # All four cells of a 2x2 table have the same absolute deviation, so any one gives the Yates-corrected statistic.
    deviation = F.greatest(F.abs(observed - expected) - 0.5, F.lit(0.0))
    yates_chi2 = F.try_divide(
        (deviation * n) ** 2, expected * (n - row_total) * (n - column_total)
    )
    # Each empty cell contributes its expected count. These sum to n minus the expected counts of the non-empty cells,
    # computed with decimals to keep the subtraction exact.
    marginal_product_sum = F.sum(
        row_total.cast("decimal(18,0)") * column_total.cast("decimal(18,0)")
    )
    sample_size = F.max(n).cast("decimal(18,0)")
    empty_cell_term = (sample_size * sample_size - marginal_product_sum).cast(
        "double"
    ) / F.max(n)

    row_levels = F.count_distinct(row_var)
    column_levels = F.count_distinct(column_var)
    group_stats = (
        with_expected_counts(measure(cell_counts), row_var, column_var, keys)
        .groupBy(*keys)
        .agg(
            total(observed).alias("n"),
            (F.sum((observed - expected) ** 2 / expected) + empty_cell_term).alias(
                "pearson"
            ),
            F.max(yates_chi2).alias("corrected"),
            F.when(
                F.least(row_levels, column_levels) > 1,
                (row_levels - 1) * (column_levels - 1),
            ).alias("dof"),
        )
    )
    dof = F.col("dof")
    chi2 = F.when(dof == 1, F.col("corrected")).when(dof > 1, F.col("pearson"))
    test_stats = group_stats.select(*keys, "n", chi2.alias("chi2"), dof)
    return _with_significance(test_stats, chi_square_upper(F.col("chi2"), dof), alpha)


def _with_significance(
    test_stats: DataFrame, p_value: Column, alpha: float
) -> DataFrame:
    return test_stats.withColumn("p_value", p_value).withColumn(
        "significant", F.col("p_value") < alpha
    )
