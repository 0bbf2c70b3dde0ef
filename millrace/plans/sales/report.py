"""Sales report metrics. Validation is strict: any invalid order line causes the whole table to be rejected."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.errors import RefusedError
from millrace.functions.numeric import round_half_even, total
from millrace.functions.temporal import month_start
from millrace.functions.text import format_thousands
from millrace.operators.imputation import fit_median_imputer_from_counts
from millrace.operators.outliers import winsorize
from millrace.operators.ranking import top_n
from millrace.operators.reshape import dataframe_from_rows, unpivot_columns
from millrace.operators.table_rules import require_no_violations, require_columns
from millrace.plans.sales.lines import (
    CLIPPED_COLUMNS,
    REQUIRED_COLUMNS,
    LineCounts,
    is_bad_discount,
    is_bad_quantity,
    net_amount,
    cast_lines,
)
from millrace.workspace import checkpoint, run_concurrently

TOP_CATEGORIES = 10
METRICS_SCHEMA = "kind string, item string, place int, figure double"

# Display suffixes: Korean won and the Korean counter word for orders.
CURRENCY_UNIT = "원"
ORDER_UNIT = "건"


def clean_strictly(lines: DataFrame, weight: Column | None = None) -> DataFrame:
    """Cast, impute and winsorize the lines using their own statistics, and add ``amount``. No numeric nulls remain.

    Missing prices use the category median, then the overall median after that imputation; missing discounts become 0.
    Raises ``RefusedError``, listing the violated rules, if a numeric value is still missing or a discount is outside
    [0, 1]. ``weight`` is the number of order lines each row represents.
    """
    counts = LineCounts.of(lines, weight)
    imputer = fit_median_imputer_from_counts(
        counts.prices, "category", "unit_price", fallback_after_fill=True
    )
    violation_conditions = {
        "quantity is missing or not a number": is_bad_quantity(F.col("quantity")),
        "unit_price is missing and no line has one to fill it from": F.lit(
            imputer.fallback is None
        ),
        "discount is outside 0 to 1": is_bad_discount(F.col("discount")),
    }
    _, fences = run_concurrently(
        lines.sparkSession,
        lambda: require_no_violations(
            counts.terms, violation_conditions, F.col("rows")
        ),
        lambda: counts.fences(imputer),
    )
    imputed_df = imputer.apply(cast_lines(lines)).withColumn(
        "discount", F.zeroifnull("discount")
    )
    return winsorize(imputed_df, CLIPPED_COLUMNS, fences).withColumn(
        "amount", net_amount()
    )


def count_orders(lines: DataFrame) -> int:
    """Return the exact number of distinct non-null order IDs."""
    return lines.agg(F.count_distinct("order_id")).first()[0]


def compute_report_metrics(
    lines: DataFrame, categories: int = TOP_CATEGORIES
) -> DataFrame:
    """Apply strict cleaning and return 'kpi' rows (sales, order count, average order value) and top 'category' rows."""
    return _figures(
        require_columns(lines, REQUIRED_COLUMNS),
        F.lit(1),
        lambda: count_orders(lines),
        categories,
    )


def compute_metrics_from_counts(
    line_counts: DataFrame,
    get_order_count: Callable[[], int],
    categories: int = TOP_CATEGORIES,
) -> DataFrame:
    """Compute report metrics from ``count_by_pricing_columns`` output, for repeated runs on mostly unchanged lines."""
    return _figures(line_counts, F.col("rows"), get_order_count, categories)


def _figures(
    lines: DataFrame,
    weight: Column,
    get_order_count: Callable[[], int],
    categories: int,
) -> DataFrame:
    def aggregate_category_sales() -> DataFrame:
        cleaned_df = clean_strictly(lines, weight)
        return checkpoint(
            cleaned_df.groupBy("category").agg(
                F.sum(F.col("amount") * weight).alias("amount")
            )
        )

    category_sales_df, order_count = run_concurrently(
        lines.sparkSession, aggregate_category_sales, get_order_count
    )
    wide_kpis_df = category_sales_df.agg(
        *_kpi_columns(total("amount"), F.lit(order_count))
    )
    kpis_df = unpivot_columns(
        wide_kpis_df,
        {name: F.col(name).cast("double") for name in wide_kpis_df.columns},
        "item",
        "figure",
    )
    top_categories_df = top_n(
        category_sales_df.dropna(subset=["category"]),
        [F.desc("amount"), "category"],
        categories,
    ).select(
        F.lit("category").alias("kind"),
        F.col("category").alias("item"),
        "place",
        round_half_even(F.col("amount")).alias("figure"),
    )
    return top_categories_df.unionByName(
        kpis_df.withColumn("kind", F.lit("kpi")), allowMissingColumns=True
    )


def build_rejection_metrics(spark: SparkSession, error: RefusedError) -> DataFrame:
    """Return a single metrics row with the invalid row count for a rejected report."""
    return dataframe_from_rows(
        spark, METRICS_SCHEMA, [("refused", "bad_rows", None, float(error.bad_rows))]
    )


def compute_monthly_kpis(cleaned_lines: DataFrame) -> DataFrame:
    """Return KPIs per order month as numbers and display text. Lines without a date are grouped under 'unknown'."""
    kpis_df = cleaned_lines.groupBy(
        month_start(F.col("order_date")).alias("order_month")
    ).agg(*_kpi_columns(total("amount"), F.count_distinct("order_id")))
    return kpis_df.withColumns(
        {
            "order_month": F.coalesce(
                F.col("order_month").cast("string").substr(1, len("yyyy-MM")),
                F.lit("unknown"),
            ),
            "total_sales_text": format_thousands(F.col("total_sales"), CURRENCY_UNIT),
            "order_count_text": format_thousands(F.col("order_count"), ORDER_UNIT),
        }
    )


def _kpi_columns(total_sales: Column, order_count: Column) -> list[Column]:
    return [
        round_half_even(total_sales).alias("total_sales"),
        order_count.alias("order_count"),
        round_half_even(F.zeroifnull(F.try_divide(total_sales, order_count))).alias(
            "average_order"
        ),
    ]
