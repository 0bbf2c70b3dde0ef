"""Learning curves for gradient-boosted regression with early stopping."""

from collections.abc import Iterator, Sequence
from contextlib import closing

from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.ml import histogram_boosting
from millrace.ml.features import FeatureRules
from millrace.ml.models import BoostingSettings, prepare_training_rows
from millrace.operators.reshape import dataframe_from_rows
from millrace.workspace import Measured, checkpoint

PATIENCE = 10

_ROUNDS_PER_CHECKPOINT = 10
_CURVE_SCHEMA = "round_no int, validation_rows bigint, train_rmse double, validation_rmse double, is_best boolean"


def find_stopping_round(
    errors: Sequence[float], patience: int = PATIENCE
) -> int | None:
    """Return the first round (1-based) ending ``patience`` rounds with no improvement on the round before them."""
    for end in range(patience, len(errors)):
        if min(errors[end - patience + 1 : end + 1]) >= errors[end - patience]:
            return end + 1
    return None


def boosting_curve(
    train_df: DataFrame,
    val_df: DataFrame,
    key: str,
    target: str,
    features: FeatureRules,
    settings: BoostingSettings = BoostingSettings(),
    patience: int = PATIENCE,
) -> DataFrame:
    """Fit boosted trees on ``train_df`` and return training and validation RMSE per round, up to the stopping round.

    MLlib's boosting has no patience parameter, so trees are added one at a time. None are fitted after stopping.
    """
    train_data, val_data = (
        prepare_training_rows(df, key, target, features) for df in (train_df, val_df)
    )
    if not (train_data.rows and val_data.rows):
        return dataframe_from_rows(train_df.sparkSession, _CURVE_SCHEMA, [])
    train_errors, val_errors = [], []
    with closing(_boosting_rounds(train_data, val_data, settings)) as rounds:
        while (
            len(val_errors) < settings.max_rounds
            and find_stopping_round(val_errors, patience) is None
        ):
            train_rmse, val_rmse = next(rounds)
            train_errors.append(train_rmse)
            val_errors.append(val_rmse)
    best_index = val_errors.index(min(val_errors))
    curve = [
        (i + 1, val_data.rows, train_errors[i], error, i == best_index)
        for i, error in enumerate(val_errors)
    ]
    return dataframe_from_rows(train_df.sparkSession, _CURVE_SCHEMA, curve)


def _boosting_rounds(
    train_data: Measured, val_data: Measured, settings: BoostingSettings
) -> Iterator[tuple[float, float]]:
    """Lazily fit one tree to the residuals per round, yielding the training and validation RMSE."""
    estimator = DecisionTreeRegressor(**settings.tree_options)
    if histogram_boosting.should_use_histogram_boosting(train_data, estimator):
        with closing(
            histogram_boosting.boosting_rounds(
                [train_data, val_data], estimator, settings.rate
            )
        ) as rounds:
            yield from (step.errors for step in rounds)
    else:
        yield from _mllib_rounds(train_data.frame, val_data.frame, estimator, settings)


def _mllib_rounds(
    train_df: DataFrame,
    val_df: DataFrame,
    estimator: DecisionTreeRegressor,
    settings: BoostingSettings,
) -> Iterator[tuple[float, float]]:
    is_train = F.col("_is_used")
    residual = F.col("_label")
    rmse_exprs = [
        F.sqrt(F.avg(F.when(in_split, residual * residual)))
        for in_split in (is_train, ~is_train)
    ]
    df = train_df.withColumn("_is_used", F.lit(True)).union(
        val_df.withColumn("_is_used", F.lit(False))
    )
    df = df.drop("_key", "_figures")
    try:
        for round_no in range(1, settings.max_rounds + 1):
            scored_df, previous_df = (
                estimator.fit(df.filter(is_train)).transform(df),
                df,
            )
            weight = 1.0 if round_no == 1 else settings.rate
            df = scored_df.withColumn(
                "_label", residual - weight * F.col("_score")
            ).drop("_score")
            df = df.persist() if round_no % _ROUNDS_PER_CHECKPOINT else checkpoint(df)
            metrics = df.agg(*rmse_exprs).first()
            previous_df.unpersist()
            yield tuple(metrics)
    finally:
        df.unpersist()
