"""Order analysis pipeline that produces chart tables, two significance tests and a saved amount model."""

from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.ml.metrics import regression_metrics
from millrace.ml.models import BoostingSettings, score_after_reload
from millrace.ml.splits import (
    get_test_set,
    random_split,
    get_train_set,
    ensure_key_column,
)
from millrace.operators.reshape import single_row_dataframe
from millrace.operators.significance import chi_square_test, welch_test
from millrace.operators.table_rules import require_columns
from millrace.plans.orders import charts
from millrace.plans.orders.regression import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    train_amount_model,
)
from millrace.plans.orders.summaries import (
    SEGMENT_COLUMNS,
    bar_series,
    drop_amount_outliers,
)
from millrace.sources.parquet_files import write_parquet
from millrace.workspace import run_concurrently

REQUIRED_COLUMNS = ("order_date", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES, "amount")

# The regions whose mean amounts are compared by default: Seoul and Busan.
COMPARED_REGIONS = ("서울", "부산")

_CHART_TABLES = {
    "histogram": charts.histogram,
    "density": charts.density,
    "category_boxes": charts.category_boxes,
    "monthly_sales": charts.monthly_sales,
    "correlations": charts.correlations,
    "segment_counts": charts.segment_counts,
    "segment_sales": bar_series,
}
_SUMMARY_SCHEMA = (
    "rows_before bigint, rows_after bigint, t_statistic double, t_p_value double, chi2 double, chi2_dof bigint,"
    " chi2_p_value double, train_rows bigint, test_rows bigint, r2 double, rmse double, mae double,"
    " reload_matches boolean"
)


def run_order_analysis(
    orders: DataFrame,
    output_dir: str,
    regions: tuple[str, str] = COMPARED_REGIONS,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Write the outlier-free orders, their chart tables and the model under ``output_dir``; return a one-row summary.

    Downstream steps read the orders back from Parquet, which avoids reparsing CSV input and enables column pruning.
    """
    spark = orders.sparkSession
    require_columns(orders, REQUIRED_COLUMNS)
    filtered_orders = write_parquet(
        ensure_key_column(drop_amount_outliers(orders), "order_id"),
        f"{output_dir}/orders",
    )

    def write_chart_table(name: str) -> None:
        write_parquet(_CHART_TABLES[name](filtered_orders), f"{output_dir}/{name}")

    metrics, significance_results, rows_before, rows_after, *_ = run_concurrently(
        spark,
        lambda: _train_and_evaluate(filtered_orders, f"{output_dir}/model", settings),
        lambda: _run_significance_tests(filtered_orders, regions),
        orders.count,
        filtered_orders.count,
        *(partial(write_chart_table, name) for name in _CHART_TABLES),
    )
    counts = {
        "rows_before": rows_before,
        "rows_after": rows_after,
        "train_rows": rows_after - metrics["test_rows"],
    }
    return single_row_dataframe(
        spark, _SUMMARY_SCHEMA, counts | significance_results | metrics
    )


def _run_significance_tests(
    filtered_orders: DataFrame, regions: tuple[str, str]
) -> dict[str, Any]:
    welch_result = welch_test(
        filtered_orders, "amount", *(F.col("region") == region for region in regions)
    ).first()
    chi2_result = chi_square_test(filtered_orders, *SEGMENT_COLUMNS).first()
    return {
        "t_statistic": welch_result.t_statistic,
        "t_p_value": welch_result.p_value,
        "chi2": chi2_result.chi2,
        "chi2_dof": chi2_result.dof,
        "chi2_p_value": chi2_result.p_value,
    }


def _train_and_evaluate(
    filtered_orders: DataFrame, model_path: str, settings: BoostingSettings
) -> dict[str, Any]:
    split_orders = random_split(filtered_orders, "order_id", seed=settings.seed)
    model = train_amount_model(get_train_set(split_orders), settings)
    predictions = score_after_reload(
        model, model_path, get_test_set(split_orders), "predicted_amount"
    )
    all_match = (F.count_if("reload_matches") == F.count("*")).alias("reload_matches")
    metrics = predictions.agg(
        *regression_metrics(F.col("amount"), F.col("predicted_amount")), all_match
    )
    return metrics.withColumnRenamed("n", "test_rows").first().asDict()
