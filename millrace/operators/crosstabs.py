"""Contingency tables. Rows are aggregated first, so the Cartesian product covers only distinct labels."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import join_lookup, with_group_aggregates
from millrace.operators.ranking import with_row_number
from millrace.workspace import Measured, run_concurrently, fan_out, measure


def complete_grid(
    df: DataFrame, row_key: str, col_key: str, output_col: str, value: Column
) -> Measured:
    """Sum ``value`` for every combination of observed non-null row and column labels, filling empty cells with 0.

    Each row label is exploded into one zero per column label, so the cost is proportional to the output size.
    """
    cells_df = measure(
        df.dropna(subset=[row_key, col_key])
        .groupBy(row_key, col_key)
        .agg(F.sum(value).alias(output_col))
    ).frame
    row_labels, col_labels = run_concurrently(
        df.sparkSession,
        *(
            partial(measure, cells_df.select(key).distinct())
            for key in (row_key, col_key)
        ),
    )
    indexed_labels = col_labels.derive(
        with_row_number(col_labels, [col_key], name="_label_no")
    )
    label_index = F.explode(F.sequence(F.lit(1), F.lit(col_labels.rows)))
    grid_df = fan_out(row_labels.frame, row_labels.rows * col_labels.rows).withColumn(
        "_label_no", label_index
    )
    zeros_df = join_lookup(grid_df, indexed_labels, ["_label_no"], "inner").select(
        row_key, col_key, F.lit(0).alias(output_col)
    )
    return measure(
        cells_df.unionByName(zeros_df)
        .groupBy(row_key, col_key)
        .agg(F.sum(output_col).alias(output_col))
    )


def pivot_grid(
    grid_df: DataFrame, row_key: str, col_key: str, value_col: str
) -> DataFrame:
    """Pivot a complete grid to one column per label. Spark fails on more than ``spark.sql.pivotMaxValues`` labels."""
    return _deduplicate_column_names(
        grid_df.groupBy(row_key).pivot(col_key).sum(value_col)
    )


def _deduplicate_column_names(df: DataFrame) -> DataFrame:
    """Add numeric suffixes to duplicate column names, ignoring case, so a pivot on dirty labels can be written."""
    seen: set[str] = set()
    names = []
    for name in df.columns:
        candidate, suffix = name, 1
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{name} ({suffix})"
        seen.add(candidate.lower())
        names.append(candidate)
    return df.toDF(*names)


def with_expected_counts(
    cells: Measured, row_key: str, col_key: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``row_total``, ``column_total``, ``n`` and the ``expected`` count under independence to ``observed`` cells.

    If ``keys`` is given, each group is treated as a separate contingency table.
    """
    observed = F.sum("observed")
    cells = with_group_aggregates(cells, keys, n=observed)
    cells = with_group_aggregates(cells, [*keys, row_key], row_total=observed)
    cells = with_group_aggregates(cells, [*keys, col_key], column_total=observed)
    return cells.frame.withColumn(
        "expected",
        F.col("row_total").cast("double") * F.col("column_total") / F.col("n"),
    )


def crosstab(df: DataFrame, row_key: str, col_key: str) -> DataFrame:
    """Return observed and expected counts for every combination of non-null row and column labels."""
    grid = complete_grid(df, row_key, col_key, "observed", F.lit(1))
    return with_expected_counts(grid, row_key, col_key).select(
        row_key, col_key, "observed", "expected"
    )
