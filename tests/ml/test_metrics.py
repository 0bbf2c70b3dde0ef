import math
import random

import pytest
from pyspark.sql import functions as F

from millrace.ml.metrics import regression_metrics, roc_auc
from tests.support import assert_rows_equal


@pytest.mark.usefixtures("either_plan")
def test_auc_matches_pairwise_comparison(spark):
    rng = random.Random(6)
    positives, negatives = (
        [float(rng.randrange(shift, 30)) for _ in range(200 - shift)]
        for shift in (5, 0)
    )
    expected_auc = sum((a > b) + (a == b) / 2 for a in positives for b in negatives) / (
        195 * 200
    )
    rows = [*(("tied", x, 1) for x in positives), *(("tied", x, 0) for x in negatives)]
    rows += [
        ("tied", None, 1),
        ("tied", math.nan, 0),
        ("tied", 3.0, None),
        ("one class", 1.0, 1),
    ]
    actual = roc_auc(
        spark.createDataFrame(rows, "key string, x double, label int"),
        "x",
        "label",
        ["key"],
    )
    assert_rows_equal(
        actual, [("tied", 195, 200, expected_auc), ("one class", 1, 0, None)]
    )


def test_regression_metrics_match_hand_computed_values(spark):
    rows = [
        ("bad", 1.0, 4.0),
        ("bad", 3.0, 2.0),
        ("bad", 50.0, None),
        ("flat", 0.1, 0.1),
        ("flat", 0.1, 0.1),
    ]
    df = spark.createDataFrame(rows, "key string, actual double, predicted double")
    metrics_df = df.groupBy("key").agg(
        *regression_metrics(F.col("actual"), F.col("predicted"))
    )
    assert_rows_equal(
        metrics_df, [("bad", 2, -4.0, math.sqrt(5), 2.0), ("flat", 2, None, 0.0, 0.0)]
    )
