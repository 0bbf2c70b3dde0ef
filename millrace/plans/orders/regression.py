"""Order amount regression model and its list price baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.numeric import finite
from millrace.functions.temporal import parse_timestamp
from millrace.ml.early_stopping import boosting_curve
from millrace.ml.features import FeatureRules, learn_feature_rules
from millrace.ml.metrics import regression_metrics
from millrace.ml.models import (
    VALIDATION_FRACTION,
    BoostingSettings,
    TabularModel,
    train_boosted_trees,
)
from millrace.ml.splits import get_test_set, random_split, get_train_set
from millrace.operators.reshape import pad_missing_groups

NUMERIC_FEATURES = ("quantity", "unit_price", "customer_age")
CATEGORICAL_FEATURES = ("region", "category", "payment_method", "customer_gender")


def fit_features(train_df: DataFrame) -> FeatureRules:
    """Fit imputation, scaling and categorical encoding for the order features."""
    return learn_feature_rules(
        train_df, NUMERIC_FEATURES, CATEGORICAL_FEATURES, standardize=True
    )


def filter_orders_before(orders: DataFrame, cutoff_date: str) -> DataFrame:
    """Return orders with a parseable date before ``cutoff_date``."""
    return orders.filter(
        parse_timestamp(F.col("order_date")) < parse_timestamp(F.lit(cutoff_date))
    )


def build_feature_table(orders: DataFrame, feature_rules: FeatureRules) -> DataFrame:
    """Return standardized numeric features and ordinal-encoded categorical features for each order."""
    return feature_rules.with_codes(orders).select(
        "order_id",
        *(feature_rules.number(name).alias(f"{name}_z") for name in NUMERIC_FEATURES),
        *(
            feature_rules.code(name).alias(f"{name}_code")
            for name in CATEGORICAL_FEATURES
        ),
    )


def train_amount_model(
    train_df: DataFrame, settings: BoostingSettings = BoostingSettings()
) -> TabularModel:
    """Fit preprocessing and boosted trees using only ``train_df``."""
    return train_boosted_trees(
        train_df, "order_id", "amount", fit_features(train_df), settings
    )


def learning_curve(
    filtered_orders: DataFrame, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Return training and validation error per boosting round on a 90/10 split, with early stopping."""
    split_orders = random_split(
        filtered_orders, "order_id", VALIDATION_FRACTION, settings.seed
    )
    train_df = get_train_set(split_orders)
    return boosting_curve(
        train_df,
        get_test_set(split_orders),
        "order_id",
        "amount",
        fit_features(train_df),
        settings,
    )


def list_price_metrics(filtered_orders: DataFrame) -> DataFrame:
    """Evaluate ``quantity * unit_price`` as a predictor of amount, overall and per category, in a single scan."""
    list_price = finite(F.col("quantity")) * finite(F.col("unit_price"))
    priced_orders = filtered_orders.select(
        "category", "amount", list_price.alias("list_price")
    ).dropna(subset=["list_price"])
    orders_by_grain = pad_missing_groups(
        priced_orders.withColumn("grain", F.explode(F.lit(["all", "category"]))),
        "grain",
        ["all"],
    )
    category = F.when(F.col("grain") == "category", F.col("category")).alias("category")
    return orders_by_grain.groupBy("grain", category).agg(
        *regression_metrics(F.col("amount"), F.col("list_price"))
    )
