"""Order line queries over a data directory's history (``sales_raw``) and incremental deliveries (``sales_feed``)."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.errors import RefusedError
from millrace.plans.churn import subscribers
from millrace.plans.sales import (
    categories,
    cleaning,
    deliveries,
    estimates,
    publishing,
    report,
    rules,
)
from millrace.plans.sales.lines import (
    LINE_COLUMNS,
    REQUIRED_COLUMNS,
    net_amount,
    cast_lines,
)
from millrace.plans.sales.rules import CleaningRules
from millrace.sources.tables import read_table
from millrace.workspace import make_output_path

_log = logging.getLogger(__name__)


def sales_type_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the feed's date and numeric columns, replacing invalid values and negative prices with null."""
    return cast_lines(_read_feed(spark, data_dir)).select(
        "line_id", "order_date", "quantity", "unit_price", "discount"
    )


def sales_price_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed line with its category's median price, imputed price and region, and price source."""
    imputed_df = rules.impute_prices(_read_feed(spark, data_dir))
    return imputed_df.select(
        "line_id", "category", "region", "category_median", "unit_price", "price_from"
    )


def sales_cleaning_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit cleaning rules on the history, save them for later runs, and return the fitted parameters."""
    return CleaningRules.learn(_read_history(spark, data_dir)).save(
        make_output_path(spark, "cleaning-rules")
    )


def sales_feed_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed using rules fitted on the history only."""
    cleaned_df = CleaningRules.learn(_read_history(spark, data_dir)).apply(
        _read_feed(spark, data_dir)
    )
    return cleaned_df.select("line_id", *LINE_COLUMNS, "net_sales", "flag")


def cleaning_rule_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift between cleaning rules fitted on the history and on the feed."""
    return rules.compute_rule_drift(
        _read_history(spark, data_dir), _read_feed(spark, data_dir)
    )


def sales_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the history and return its per-category summary."""
    lookup_df = read_table(spark, data_dir, "category_info")
    return cleaning.run_cleaning(
        _read_history(spark, data_dir),
        lookup_df,
        make_output_path(spark, "sales-cleaning"),
    ).by_category


def category_region_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned net sales in long format, with one row per category and region."""
    return cleaning.sales_by_category_region(_read_cleaned_history(spark, data_dir))


def category_region_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned net sales in wide format, with one row per category and one column per region."""
    return cleaning.pivot_sales_by_region(category_region_pivot(spark, data_dir))


def sales_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the history's row count, null count and maximum quantity before and after cleaning."""
    return cleaning.audit(
        _read_history(spark, data_dir), _read_cleaned_history(spark, data_dir)
    )


def sales_category_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each feed line with its category's display name."""
    enriched_df = categories.with_category_names(
        _read_feed(spark, data_dir), read_table(spark, data_dir, "category_info")
    )
    return enriched_df.select("line_id", "category", "category_name", "listed")


def unmapped_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories in the history or feed that are missing from the lookup table."""
    lookup_df = read_table(spark, data_dir, "category_info")
    return categories.find_unmapped_categories(
        _read_history(spark, data_dir), _read_feed(spark, data_dir), lookup_df
    )


def sales_delivery_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's validation status and invalid line counts."""
    return deliveries.validate_deliveries(_read_feed(spark, data_dir))


def refused_delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lines of rejected deliveries, flagging the invalid ones so each delivery can be fixed and resent."""
    _, rejected_df = deliveries.split_deliveries(_read_feed(spark, data_dir))
    return deliveries.with_rejection_reason(rejected_df)


def sales_order_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert accepted deliveries into the stored history and return it. A resent order replaces its earlier lines."""
    store = deliveries.OrderStore(spark, make_output_path(spark, "order-book"))
    return store.merge(_read_history(spark, data_dir), _read_feed(spark, data_dir))


def sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that differ between the history and the feed or appear in only one of them."""
    return deliveries.find_order_mismatches(
        _read_history(spark, data_dir), _read_feed(spark, data_dir)
    )


def sales_strict_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after the report's strict cleaning, or no rows if it fails validation."""
    return _read_strictly_cleaned_history(spark, data_dir).select(
        *REQUIRED_COLUMNS, "amount"
    )


def monthly_sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's KPIs per order month, or no rows if the history fails validation."""
    return report.compute_monthly_kpis(_read_strictly_cleaned_history(spark, data_dir))


def daily_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales report once and return its metrics, or the invalid row count if validation fails."""

    def read_inputs() -> tuple[DataFrame, DataFrame]:
        lines_df = read_table(spark, data_dir, "sales_raw", REQUIRED_COLUMNS)
        return lines_df, read_table(
            spark, data_dir, "telco_churn", subscribers.REQUIRED_COLUMNS
        )

    (result,) = publishing.run_report_loop(
        read_inputs, make_output_path(spark, "sales-report")
    )
    return (
        report.build_rejection_metrics(spark, result)
        if isinstance(result, RefusedError)
        else result.figures
    )


def sales_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return a month-end report snapshot for each month with deliveries."""
    location = make_output_path(spark, "report-history")
    return publishing.ReportHistory(
        _read_history(spark, data_dir), _read_feed(spark, data_dir), location
    ).backfill()


def approx_category_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's price quartiles in a single scan, within a rank error of 0.1%."""
    return estimates.approx_price_quartiles(_read_history(spark, data_dir))


def approx_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order counts across the history and feed, overall and per category."""
    return estimates.order_counts(
        _read_history(spark, data_dir).unionByName(
            _read_feed(spark, data_dir).select(*LINE_COLUMNS)
        )
    )


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_raw")


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_feed")


def _read_cleaned_history(spark: SparkSession, data_dir: str) -> DataFrame:
    history_df = _read_history(spark, data_dir)
    return CleaningRules.learn(history_df).apply(history_df)


def _read_strictly_cleaned_history(spark: SparkSession, data_dir: str) -> DataFrame:
    history_df = _read_history(spark, data_dir)
    try:
        return report.clean_strictly(history_df)
    except RefusedError as error:
        _log.warning("the order history gives no rows: %s", error)
        return (
            cast_lines(history_df)
            .withColumn("amount", net_amount())
            .filter(F.lit(False))
        )
