"""Sales summaries by region and category, excluding orders with outlier amounts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numeric import finite, total
from millrace.operators.estimates import RANK_ERROR
from millrace.operators.order_statistics import SortedColumn, query_order_statistics
from millrace.operators.outliers import (
    OUTER_QUARTILES,
    Fences,
    drop_outliers,
    compute_iqr_bounds,
)
from millrace.operators.ranking import top_n, with_row_number
from millrace.operators.reconcile import reconcile
from millrace.operators.sql import run_sql
from millrace.operators.table_rules import null_profile
from millrace.sources.csv_files import read_csv_typed

NUMERIC_COLUMNS = ("quantity", "unit_price", "customer_age", "amount")
SEGMENT_COLUMNS = ("region", "category")
SUMMARY_COLUMNS = (*SEGMENT_COLUMNS, "amount")

# Chart label for a null region or category (Korean for "unknown").
MISSING_LABEL = "미상"

_SUMMARY_SQL = """
    WITH kept AS (SELECT * FROM orders WHERE amount BETWEEN :lower AND :upper)
    SELECT region, category, sum(amount) AS total_sales, avg(amount) AS average_sales, count(*) AS sales_count
    FROM kept
    GROUP BY region, category
"""


@dataclass(frozen=True)
class SalesOverview:
    """The ranked summary, the input's null profile, and row counts before and after outlier removal."""

    summary: DataFrame
    profile: DataFrame
    row_counts: DataFrame


def read_order_files(
    spark: SparkSession, location: str, required: Sequence[str] = SUMMARY_COLUMNS
) -> DataFrame:
    """Read orders from UTF-8 CSV files with a header and an optional BOM. Non-numeric columns remain strings."""
    return read_csv_typed(
        spark,
        location,
        ", ".join(f"{name} double" for name in NUMERIC_COLUMNS),
        required,
    )


def drop_amount_outliers(orders: DataFrame) -> DataFrame:
    """Return the orders whose amount is within the global IQR bounds, preserving all columns."""
    return drop_outliers(orders, "amount")


def classify_outliers(orders: DataFrame) -> DataFrame:
    """Classify each order's amount as 'kept', 'low', 'high' or 'missing', and include the IQR bounds."""
    bounds = compute_iqr_bounds(orders, ["amount"])["amount"]
    amount = finite(F.col("amount"))
    return orders.select(
        "order_id",
        amount.alias("amount"),
        F.lit(bounds.lower).cast("double").alias("lower_fence"),
        F.lit(bounds.upper).cast("double").alias("upper_fence"),
        bounds.verdict(amount).alias("verdict"),
    )


def sales_by_segment(orders: DataFrame) -> DataFrame:
    """Compute the sum, mean and count of amounts per region and category. Null keys form their own groups."""
    return orders.groupBy(*SEGMENT_COLUMNS).agg(
        F.sum("amount").alias("total_sales"),
        F.avg("amount").alias("average_sales"),
        F.count("amount").alias("sales_count"),
    )


def ranked_summary(orders: DataFrame) -> DataFrame:
    """Rank segments by total sales excluding outliers, breaking ties by region and then category."""
    order_by = [
        F.desc("total_sales"),
        *(F.asc_nulls_last(name) for name in SEGMENT_COLUMNS),
    ]
    return with_row_number(sales_by_segment(drop_amount_outliers(orders)), order_by)


def sales_overview(orders: DataFrame) -> SalesOverview:
    """Return ``ranked_summary`` with a null profile and row counts for data quality checks."""
    summary = ranked_summary(orders)
    rows_after = summary.agg(total("sales_count")).scalar()
    row_counts = orders.agg(F.count("*").alias("rows_before")).withColumn(
        "rows_after", rows_after
    )
    return SalesOverview(summary, null_profile(orders), row_counts)


def compare_with_sql(orders: DataFrame, query: str = _SUMMARY_SQL) -> DataFrame:
    """Reconcile the summary with a SQL query that reads ``orders`` and takes the IQR bounds as parameters."""
    bounds = compute_iqr_bounds(orders, ["amount"])["amount"]
    sql_summary = run_sql(
        orders.sparkSession, query, {"orders": orders}, bounds._asdict()
    )
    return reconcile(
        sales_by_segment(orders.filter(bounds.contains(F.col("amount")))),
        sql_summary,
        SEGMENT_COLUMNS,
        ("job", "sql"),
    )


def bar_series(kept: DataFrame) -> DataFrame:
    """Aggregate sales per segment for a grouped bar chart, filling null labels with ``MISSING_LABEL``."""
    return sales_by_segment(kept.fillna(MISSING_LABEL, list(SEGMENT_COLUMNS)))


def approx_sales_summary(orders: DataFrame) -> DataFrame:
    """Aggregate sales per segment within approximate IQR bounds, which take one scan instead of two or three."""
    amounts = orders.select(finite(F.col("amount")).alias("amount"))
    q1, q3 = amounts.approxQuantile(
        "amount", list(OUTER_QUARTILES), RANK_ERROR / 2
    ) or (None, None)
    summary = sales_by_segment(
        orders.filter(Fences.around(q1, q3).contains(F.col("amount")))
    )
    quartiles = F.lit(q1).cast("double").alias("q1"), F.lit(q3).cast("double").alias(
        "q3"
    )
    return summary.select(
        *SEGMENT_COLUMNS, *quartiles, "total_sales", "average_sales", "sales_count"
    )


def compare_quartile_rules(orders: DataFrame) -> DataFrame:
    """Compare outlier filtering under linear and nearest quartile interpolation, and count the segments that differ."""

    def compute_quartiles(
        columns: dict[str, SortedColumn],
    ) -> dict[str, list[float | None]]:
        return {
            method: [columns["amount"].quantile(q, method) for q in OUTER_QUARTILES]
            for method in ("linear", "nearest")
        }

    amount = F.col("amount")
    quartiles = query_order_statistics(orders, {"amount": amount}, compute_quartiles)
    inliers = {
        method: F.when(Fences.around(*pair).contains(amount), amount)
        for method, pair in quartiles.items()
    }
    segments = orders.groupBy(*SEGMENT_COLUMNS).agg(
        *(
            F.struct(F.count(col).alias("rows"), F.sum(col).alias("sales")).alias(
                method
            )
            for method, col in inliers.items()
        )
    )
    method_stats = [
        F.struct(
            F.lit(method).alias("quartile_rule"),
            F.lit(q1).cast("double").alias("q1"),
            F.lit(q3).cast("double").alias("q3"),
            total(f"{method}.rows").alias("kept_rows"),
            total(f"{method}.sales").alias("total_sales"),
            F.count_if(F.col("linear.rows") != F.col("nearest.rows")).alias(
                "differing_groups"
            ),
        )
        for method, (q1, q3) in quartiles.items()
    ]
    return segments.agg(F.array(*method_stats).alias("rules")).select(F.inline("rules"))


def largest(orders: DataFrame, n: int = 100) -> DataFrame:
    """Return the top ``n`` orders by amount, including outliers and breaking ties by ascending order ID."""
    ranked = top_n(
        orders.filter(finite(F.col("amount")).isNotNull()),
        [F.desc("amount"), "order_id"],
        n,
    )
    return ranked.select("place", "order_id", "order_date", *SEGMENT_COLUMNS, "amount")
