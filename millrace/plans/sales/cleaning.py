"""The cleaning job: fit rules on raw order lines, apply them, and report the results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.numeric import round_half_even, total
from millrace.operators.coercion import as_number
from millrace.operators.crosstabs import complete_grid, pivot_grid
from millrace.operators.quantiles import count_values, quantile, rank_values
from millrace.operators.table_rules import null_cells, require_columns
from millrace.plans.sales.categories import with_category_names
from millrace.plans.sales.lines import LINE_COLUMNS
from millrace.plans.sales.rules import UNKNOWN_REGION, CleaningRules
from millrace.sources.parquet_files import write_parquet
from millrace.workspace import run_concurrently


@dataclass(frozen=True)
class CleaningResult:
    """The stored outputs of the cleaning job."""

    rules: DataFrame
    cleaned: DataFrame
    by_category: DataFrame
    by_category_and_region: DataFrame
    audit: DataFrame


def run_cleaning(
    lines: DataFrame,
    category_info: DataFrame,
    output_dir: str,
    region_fill: str = UNKNOWN_REGION,
) -> CleaningResult:
    """Fit cleaning rules on ``lines``, apply them, and write each result to a subdirectory of ``output_dir``."""
    spark = lines.sparkSession
    rules = CleaningRules.learn(require_columns(lines, LINE_COLUMNS), region_fill)
    stored_rules, cleaned = run_concurrently(
        spark,
        lambda: rules.save(f"{output_dir}/rules"),
        lambda: write_parquet(rules.apply(lines), f"{output_dir}/cleaned"),
    )
    reports = run_concurrently(
        spark,
        lambda: write_parquet(
            category_summary(cleaned, category_info), f"{output_dir}/by_category"
        ),
        lambda: write_parquet(
            sales_by_category_region(cleaned), f"{output_dir}/by_category_and_region"
        ),
        lambda: write_parquet(audit(lines, cleaned), f"{output_dir}/audit"),
    )
    return CleaningResult(stored_rules, cleaned, *reports)


def category_summary(cleaned: DataFrame, category_info: DataFrame) -> DataFrame:
    """Summarize non-null categories: display name, count of lines with an order ID, mean and median price, sales."""
    price_counts = count_values(
        cleaned.dropna(subset=["category"]),
        ["category"],
        "unit_price",
        F.count("order_id").alias("order_lines"),
        F.sum("net_sales").alias("net_sales"),
    )
    ranked = rank_values(price_counts, ["category"], "unit_price").frame
    mean_price = F.try_divide(
        F.sum(F.col("unit_price") * F.col("rows")), F.max("group_weight")
    )
    summary = ranked.groupBy("category").agg(
        F.sum("order_lines").alias("order_lines"),
        round_half_even(mean_price, 1).alias("mean_price"),
        round_half_even(quantile("unit_price", 0.5), 1).alias("median_price"),
        round_half_even(total("net_sales"), 1).alias("total_sales"),
    )
    return with_category_names(summary, category_info).select(
        "category", "category_name", *summary.columns[1:]
    )


def sales_by_category_region(cleaned: DataFrame) -> DataFrame:
    """Sum net sales for every category and region pair, rounding to one decimal and filling missing pairs with zero."""
    sales = complete_grid(
        cleaned, "category", "region", "total_sales", F.col("net_sales")
    ).frame
    return sales.withColumn("total_sales", round_half_even(F.col("total_sales"), 1))


def pivot_sales_by_region(sales: DataFrame) -> DataFrame:
    """Pivot the output of ``sales_by_category_region`` to one row per category and one column per region."""
    return pivot_grid(sales, "category", "region", "total_sales")


def audit(lines: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Report the row count, null count and maximum quantity before and after cleaning."""

    def profile_stage(stage: str, df: DataFrame) -> DataFrame:
        return df.agg(
            F.lit(stage).alias("stage"),
            F.count("*").alias("row_count"),
            null_cells(df).alias("null_cells"),
            F.max(as_number(df, "quantity")).alias("max_quantity"),
        )

    before = lines.select(*LINE_COLUMNS)
    after = cleaned.select(*LINE_COLUMNS, "net_sales")
    return profile_stage("before", before).union(profile_stage("after", after))
