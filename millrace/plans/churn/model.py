"""Feature preprocessing, training and scoring for the random forest churn model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from millrace.ml.features import FeatureRules, learn_feature_rules
from millrace.ml.models import ForestSettings, TabularModel, train_forest
from millrace.operators.table_rules import require_columns
from millrace.plans.churn.subscribers import KEY, attribute_columns, cast_subscribers
from millrace.workspace import repartition_small_input

SCORE_COLUMN = "churn_probability"


def fit_features(train_df: DataFrame) -> FeatureRules:
    """Fit imputation and one-hot encoding rules by column type, excluding the ID and target columns."""
    features = [
        name for name in attribute_columns(train_df) if name not in ("churn", "label")
    ]
    numeric = [
        name
        for name in features
        if isinstance(train_df.schema[name].dataType, NumericType)
    ]
    return learn_feature_rules(
        train_df,
        numeric,
        [name for name in features if name not in numeric],
        one_hot=True,
    )


def train_churn_model(
    train_df: DataFrame, settings: ForestSettings = ForestSettings()
) -> TabularModel:
    """Fit the preprocessing and a class-balanced random forest on labelled, typed subscribers."""
    return train_forest(train_df, KEY, "label", fit_features(train_df), settings)


def score_subscribers(raw: DataFrame, model: TabularModel) -> DataFrame:
    """Return each raw subscriber's actual label, if any, and churn probability. Supports streaming input.

    Columns are cast to the types used in training. The ``churn`` column is optional.
    """
    numeric = list(model.features.numbers)
    require_columns(raw, [KEY, *numeric, *model.features.categories])
    if "churn" not in raw.columns:
        raw = raw.withColumn("churn", F.lit(None).cast("string"))
    return model.score(
        repartition_small_input(cast_subscribers(raw, numeric)), SCORE_COLUMN
    ).select(KEY, "label", SCORE_COLUMN)
