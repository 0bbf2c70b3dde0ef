"""End-to-end churn analysis: run two significance tests and train, evaluate and save a random forest."""

import logging
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import normalize
from millrace.ml.metrics import roc_auc
from millrace.ml.models import ForestSettings
from millrace.ml.splits import (
    get_test_set,
    stratified_split,
    get_train_set,
    ensure_key_column,
)
from millrace.operators.reshape import single_row_dataframe
from millrace.operators.significance import chi_square_test
from millrace.plans.churn.model import SCORE_COLUMN, train_churn_model
from millrace.plans.churn.statistics import charge_box_summary, feature_t_tests
from millrace.plans.churn.subscribers import KEY, cast_subscribers
from millrace.sources.parquet_files import write_parquet
from millrace.workspace import run_concurrently, repartition_small_input

_SUMMARY_SCHEMA = (
    "bad_labels bigint, t_statistic double, t_p_value double, chi2 double, chi2_p_value double,"
    " train_rows bigint, test_rows bigint, roc_auc double"
)

_log = logging.getLogger(__name__)


def run_churn_analysis(
    raw: DataFrame, output_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Write ``subscribers``, ``charge_boxes`` and ``model`` under ``output_dir``, and return a one-row summary.

    Training is skipped if any churn value cannot be parsed as a label, since imputing or dropping those rows would bias
    the model. The significance tests still run, and the invalid values are written to ``unreadable_labels``.
    """
    spark = raw.sparkSession
    subscribers = write_parquet(
        ensure_key_column(cast_subscribers(raw), KEY), f"{output_dir}/subscribers"
    )
    training_metrics, significance_results, _ = run_concurrently(
        spark,
        lambda: _train_if_labels_valid(subscribers, output_dir, settings),
        lambda: _run_significance_tests(subscribers),
        lambda: write_parquet(
            charge_box_summary(subscribers), f"{output_dir}/charge_boxes"
        ),
    )
    return single_row_dataframe(
        spark, _SUMMARY_SCHEMA, training_metrics | significance_results
    )


def _run_significance_tests(subscribers: DataFrame) -> dict[str, Any]:
    t_test_result = feature_t_tests(subscribers, ["monthly_charges"]).first()
    chi2_result = chi_square_test(subscribers, "contract", "churn").first()
    return {
        "t_statistic": t_test_result.t_statistic,
        "t_p_value": t_test_result.p_value,
        "chi2": chi2_result.chi2,
        "chi2_p_value": chi2_result.p_value,
    }


def _train_if_labels_valid(
    subscribers: DataFrame, output_dir: str, settings: ForestSettings
) -> dict[str, Any]:
    is_invalid = F.col("label").isNull()
    total_rows, invalid_count = subscribers.agg(
        F.count("*"), F.count_if(is_invalid)
    ).first()
    if invalid_count:
        invalid_values = (
            subscribers.filter(is_invalid)
            .groupBy(normalize(F.col("churn")).alias("churn_text"))
            .count()
        )
        write_parquet(
            invalid_values.withColumnRenamed("count", "subscribers"),
            f"{output_dir}/unreadable_labels",
        )
        _log.warning(
            "not training: %d rows have no readable label, see %s/unreadable_labels",
            invalid_count,
            output_dir,
        )
        return {"bad_labels": invalid_count}

    split = stratified_split(subscribers, KEY, "label", seed=settings.seed)
    model = train_churn_model(get_train_set(split), settings)
    metrics, _ = run_concurrently(
        subscribers.sparkSession,
        lambda: roc_auc(
            model.score(repartition_small_input(get_test_set(split)), SCORE_COLUMN),
            SCORE_COLUMN,
            "label",
        ).first(),
        lambda: model.save(f"{output_dir}/model"),
    )
    test_rows = metrics.positives + metrics.negatives
    return {
        "bad_labels": 0,
        "train_rows": total_rows - test_rows,
        "test_rows": test_rows,
        "roc_auc": metrics.roc_auc,
    }
