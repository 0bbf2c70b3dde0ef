"""Queries over the historical (``telco_churn``) and recent (``telco_recent``) subscribers in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from millrace.ml.models import score_after_reload
from millrace.ml.splits import balanced_weights, stratified_split, get_train_set
from millrace.operators.coercion import profile_column_types
from millrace.operators.crosstabs import crosstab
from millrace.plans.churn import statistics
from millrace.plans.churn.analysis import run_churn_analysis
from millrace.plans.churn.model import SCORE_COLUMN, fit_features, train_churn_model
from millrace.plans.churn.subscribers import (
    KEY,
    REQUIRED_COLUMNS,
    attribute_columns,
    audit_labels,
    filter_labelled,
    cast_subscribers,
)
from millrace.sources.tables import read_table
from millrace.workspace import make_output_path, repartition_small_input


def churn_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type of each subscriber column, with the value counts used to infer it."""
    raw = read_table(spark, data_dir, "telco_churn")
    return profile_column_types(raw, attribute_columns(raw))


def churn_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load recent subscribers with missing values set to null, numeric columns cast and a 0/1 label added."""
    return _read_recent_subscribers(spark, data_dir)


def churn_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the label for each distinct churn value, and whether each table is usable for training."""
    return audit_labels(
        {
            name: read_table(spark, data_dir, name)
            for name in ("telco_churn", "telco_recent")
        }
    )


def churn_charge_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for monthly charges by churn outcome."""
    return statistics.charge_box_summary(_read_historical_subscribers(spark, data_dir))


def churn_feature_t_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the mean of each numeric feature differs between churned and retained subscribers."""
    return statistics.feature_t_tests(_read_historical_subscribers(spark, data_dir))


def churn_feature_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each categorical feature is independent of churn."""
    return statistics.feature_chi_square_tests(
        cast_subscribers(read_table(spark, data_dir, "telco_churn"), numeric=[])
    )


def churn_contract_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contract-by-churn contingency table for the chi-square test, with observed and expected counts."""
    return crosstab(_read_historical_subscribers(spark, data_dir), "contract", "churn")


def churn_signal_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the univariate ROC AUC of each numeric feature, as a baseline for the model."""
    return statistics.feature_auc_scores(_read_historical_subscribers(spark, data_dir))


def churn_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 split stratified by label, with class weights that balance the training set."""
    split = stratified_split(
        filter_labelled(_read_historical_subscribers(spark, data_dir)).select(
            KEY, "label"
        ),
        KEY,
        "label",
    )
    return split.withColumn(
        "class_weight", balanced_weights(get_train_set(split), "label")
    )


def churn_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit preprocessing on historical subscribers, save it and return the feature matrix for recent subscribers."""
    feature_rules = fit_features(_read_historical_subscribers(spark, data_dir))
    feature_rules.save(make_output_path(spark, "churn-features"))
    return feature_rules.indicator_table(_read_recent_subscribers(spark, data_dir), KEY)


def churn_forest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all labelled subscribers with a random forest trained on a stratified 80% split."""
    split = stratified_split(
        filter_labelled(_read_historical_subscribers(spark, data_dir)), KEY, "label"
    )
    return (
        train_churn_model(get_train_set(split))
        .score(repartition_small_input(split), SCORE_COLUMN)
        .select(KEY, "label", "split", SCORE_COLUMN)
    )


def churn_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on historical subscribers, save and reload it, and score recent subscribers."""
    model = train_churn_model(
        filter_labelled(_read_historical_subscribers(spark, data_dir))
    )
    scored = score_after_reload(
        model,
        make_output_path(spark, "churn-model"),
        _read_recent_subscribers(spark, data_dir),
        SCORE_COLUMN,
    )
    return scored.select(KEY, "label", SCORE_COLUMN, "reload_matches")


def churn_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full churn analysis and return the significance test results and the model's holdout ROC AUC."""
    raw = read_table(spark, data_dir, "telco_churn", REQUIRED_COLUMNS)
    return run_churn_analysis(raw, make_output_path(spark, "churn-analysis"))


def _read_historical_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_subscribers(read_table(spark, data_dir, "telco_churn"))


def _read_recent_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_subscribers(read_table(spark, data_dir, "telco_recent"))
