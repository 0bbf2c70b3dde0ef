"""Chart data for exploratory analysis of outlier-free orders."""

from pyspark.sql import DataFrame

from millrace.operators import distributions
from millrace.operators.coercion import coerce_timestamps
from millrace.operators.crosstabs import crosstab
from millrace.plans.orders.summaries import NUMERIC_COLUMNS, SEGMENT_COLUMNS


def histogram(kept: DataFrame) -> DataFrame:
    """Count orders in 30 equal-width amount bins."""
    return distributions.histogram(kept, "amount").withColumnRenamed(
        "count", "order_count"
    )


def density(kept: DataFrame) -> DataFrame:
    """Compute a kernel density estimate of order amounts, scaled to overlay the histogram."""
    return distributions.kernel_density(kept, "amount").withColumnRenamed(
        "grid_value", "grid_amount"
    )


def category_boxes(kept: DataFrame) -> DataFrame:
    """Compute box plot statistics of order amounts per category."""
    return distributions.box_summary(kept, "category", "amount")


def monthly_sales(kept: DataFrame) -> DataFrame:
    """Return gap-filled monthly sales and order counts, excluding orders without a parseable date."""
    series = distributions.monthly_series(
        coerce_timestamps(kept, ["order_date"]), "order_date", "amount"
    )
    return series.withColumnsRenamed({"total": "total_sales", "count": "order_count"})


def correlations(kept: DataFrame) -> DataFrame:
    """Compute the Pearson correlation for every pair of numeric columns."""
    return distributions.correlation_matrix(kept, NUMERIC_COLUMNS)


def segment_counts(kept: DataFrame) -> DataFrame:
    """Return observed and expected order counts for every region and category."""
    return crosstab(kept, *SEGMENT_COLUMNS)
