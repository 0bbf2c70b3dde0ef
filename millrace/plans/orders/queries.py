"""Queries over the ``sales_wide`` table (one row per order) in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from millrace.ml.splits import random_split, get_train_set
from millrace.operators.coercion import coerce_numbers
from millrace.operators.distributions import quantile_table
from millrace.operators.outliers import trim_until_stable, winsorize
from millrace.operators.significance import chi_square_test, pairwise_welch_tests
from millrace.operators.table_rules import null_profile
from millrace.plans.orders import charts, regression, summaries
from millrace.plans.orders.analysis import run_order_analysis
from millrace.sources.tables import read_table
from millrace.workspace import make_output_path, repartition_small_input

# Preprocessing for the feature table is fitted on orders before this date.
FEATURE_CUTOFF = "2025-09-01"


def outlier_free_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, mean and count of outlier-free sales by region and category, highest total first."""
    return summaries.ranked_summary(_read_orders(spark, data_dir))


def outlier_free_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all columns of the orders that pass the amount outlier filter, replacing NaN with null."""
    return coerce_numbers(
        _read_outlier_free_orders(spark, data_dir), summaries.NUMERIC_COLUMNS
    )


def sql_summary_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the outlier-free summary matches its SQL equivalent for each segment, within a tolerance."""
    return summaries.compare_with_sql(_read_orders(spark, data_dir))


def approx_outlier_free_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize outlier-free sales using approximate quartiles with a rank error of at most 0.1%."""
    return summaries.approx_sales_summary(_read_orders(spark, data_dir))


def quartile_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare outlier filter results under nearest and linear quartile interpolation."""
    return summaries.compare_quartile_rules(_read_orders(spark, data_dir))


def region_category_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series for a grouped bar chart of outlier-free sales by region and category."""
    return summaries.bar_series(_read_outlier_free_orders(spark, data_dir))


def largest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 orders by amount for manual review of suspected outliers."""
    return summaries.largest(_read_orders(spark, data_dir))


def sales_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and the null and non-null counts of each order column."""
    return null_profile(_read_orders(spark, data_dir))


def sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric column's exact minimum, quartiles and maximum with linear and nearest interpolation."""
    return quantile_table(_read_orders(spark, data_dir), summaries.NUMERIC_COLUMNS)


def sales_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each order with its amount outlier filter result, including the reason for any rejection."""
    return summaries.classify_outliers(_read_orders(spark, data_dir))


def sales_winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each order's quantity and unit price to their IQR bounds and flag the clipped values."""
    flag_columns = {"quantity": "quantity_clipped", "unit_price": "price_clipped"}
    return winsorize(
        _read_orders(spark, data_dir).select("order_id", *flag_columns),
        list(flag_columns),
        flags=flag_columns,
    )


def repeated_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the amount outlier filter until no rows are dropped, reporting how the IQR bounds converge."""
    return trim_until_stable(_read_orders(spark, data_dir), "amount")


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outlier-free orders in 30 equal-width amount bins."""
    return charts.histogram(_read_outlier_free_orders(spark, data_dir))


def amount_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Gaussian kernel density estimate of outlier-free order amounts."""
    return charts.density(_read_outlier_free_orders(spark, data_dir))


def category_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of outlier-free order amounts per category."""
    return charts.category_boxes(_read_outlier_free_orders(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outlier-free sales by month, filling missing months with zero."""
    return charts.monthly_sales(_read_outlier_free_orders(spark, data_dir))


def sales_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric columns of outlier-free orders."""
    return charts.correlations(_read_outlier_free_orders(spark, data_dir))


def region_category_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed and expected counts of outlier-free orders for every region and category."""
    return charts.segment_counts(_read_outlier_free_orders(spark, data_dir))


def region_category_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between region and category on outlier-free orders."""
    return chi_square_test(
        _read_outlier_free_orders(spark, data_dir), *summaries.SEGMENT_COLUMNS
    )


def region_pair_t_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on outlier-free order amounts for each pair of regions."""
    return pairwise_welch_tests(
        _read_outlier_free_orders(spark, data_dir), "amount", "region"
    )


def list_price_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline metrics for the amount model, using list price as the prediction."""
    return regression.list_price_metrics(_read_outlier_free_orders(spark, data_dir))


def sales_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 train/test split of the outlier-free orders."""
    return random_split(
        _read_outlier_free_orders(spark, data_dir).select("order_id"), "order_id"
    )


def sales_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit preprocessing on orders before ``FEATURE_CUTOFF``, save it, and return features for all orders."""
    orders = _read_orders(spark, data_dir)
    feature_rules = regression.fit_features(
        regression.filter_orders_before(orders, FEATURE_CUTOFF)
    )
    feature_rules.save(make_output_path(spark, "order-features"))
    return regression.build_feature_table(orders, feature_rules)


def sales_amount_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees on 80% of the outlier-free orders and predict amounts for both splits."""
    split_orders = random_split(_read_outlier_free_orders(spark, data_dir), "order_id")
    predictions = regression.train_amount_model(get_train_set(split_orders)).score(
        repartition_small_input(split_orders), "predicted_amount"
    )
    return predictions.select("order_id", "amount", "split", "predicted_amount")


def boosting_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount model's training and validation error per boosting round, with early stopping."""
    return regression.learning_curve(_read_outlier_free_orders(spark, data_dir))


def sales_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full order analysis and return row counts, significance test results and holdout metrics."""
    return run_order_analysis(
        _read_orders(spark, data_dir), make_output_path(spark, "order-analysis")
    )


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_wide")


def _read_outlier_free_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.drop_amount_outliers(_read_orders(spark, data_dir))
