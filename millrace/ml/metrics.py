"""Exact ranking and regression metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.numeric import finite, total
from millrace.operators.ranking import with_running_total
from millrace.workspace import measure


def roc_auc(
    df: DataFrame, score_col: str, label_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ROC AUC per group: the fraction of positive-negative pairs ranked correctly, with ties counting half.

    Pairs are never materialized: rows are counted per distinct score, and a running total gives the negatives below it.
    Rows without a score or a 0/1 label are skipped. ``roc_auc`` is null if ``positives`` or ``negatives`` is zero.
    """
    scored_df = df.select(*keys, finite(F.col(score_col)).alias("score"), label_col)
    scored_label = F.when(F.col("score").isNotNull(), F.col(label_col))
    counts_df = scored_df.groupBy(*keys, "score").agg(
        F.count_if(scored_label == 1).alias("positives"),
        F.count_if(scored_label == 0).alias("negatives"),
    )
    ranked_df = with_running_total(
        measure(counts_df), keys, ["score"], F.col("negatives")
    ).frame
    u_statistic = F.sum(
        F.col("positives") * (F.col("weight_before") + F.col("negatives") / 2)
    )
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return ranked_df.groupBy(*keys).agg(
        total("positives").alias("positives"),
        total("negatives").alias("negatives"),
        F.try_divide(u_statistic, total_pairs).alias("roc_auc"),
    )


def regression_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return aggregate expressions for ``n``, ``r2``, ``rmse`` and ``mae`` over rows where both values are non-null.

    ``r2`` is null unless the actual values vary, and negative for predictions worse than their mean.
    """
    error = actual - predicted
    valid_actual = F.when(error.isNotNull(), actual)
    mse = F.avg(error * error)
    return [
        F.count(error).alias("n"),
        F.when(
            F.min(valid_actual) < F.max(valid_actual),
            1 - F.try_divide(mse, F.var_pop(valid_actual)),
        ).alias("r2"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
    ]
