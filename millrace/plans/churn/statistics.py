"""Association between typed subscriber features and churn. Features of the same type share a single scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.ml.metrics import roc_auc
from millrace.operators.distributions import box_summary
from millrace.operators.reshape import unpivot_columns, pad_missing_groups
from millrace.operators.significance import chi_square_test, welch_test

NUMERIC_FEATURES = (
    "monthly_charges",
    "total_charges",
    "tenure_months",
    "support_calls",
)
CATEGORICAL_FEATURES = (
    "gender",
    "senior",
    "contract",
    "payment_method",
    "internet_service",
)


def charge_box_summary(subscribers: DataFrame) -> DataFrame:
    """Return box plot statistics for monthly charges, grouped by ``churn`` value."""
    return box_summary(subscribers, "churn", "monthly_charges", values_repeat=True)


def feature_t_tests(
    subscribers: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Run Welch's t-test between churned and retained subscribers for each numeric feature."""
    label = F.col("label")
    results = welch_test(
        _unpivot_features(subscribers, features),
        "value",
        label == 1,
        label == 0,
        ["feature"],
    )
    return results.withColumnsRenamed(
        {
            "n_a": "n_churned",
            "n_b": "n_retained",
            "mean_a": "mean_churned",
            "mean_b": "mean_retained",
        }
    )


def feature_chi_square_tests(
    subscribers: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Run a chi-square test of independence between each categorical feature and the label."""
    return chi_square_test(
        _unpivot_features(subscribers, features), "value", "label", ["feature"]
    )


def feature_auc_scores(
    subscribers: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute the ROC AUC of each numeric feature, using its value as the churn score."""
    return roc_auc(
        _unpivot_features(subscribers, features), "value", "label", ["feature"]
    )


def _unpivot_features(subscribers: DataFrame, features: Sequence[str]) -> DataFrame:
    unpivoted = unpivot_columns(
        subscribers,
        {name: F.col(name) for name in features},
        "feature",
        "value",
        ["label"],
    )
    return pad_missing_groups(unpivoted, "feature", features)
