import math

import pytest

from millrace.ml.features import FeatureRules, learn_feature_rules
from tests.support import assert_rows_equal

SCHEMA = "id int, x double, flat double, blank double, kind string, unset string"
TRAINING_ROWS = [
    (0, 1.0, 0.1, None, "b", None),
    (1, 2.0, 0.1, None, "b", None),
    (2, 3.0, 0.1, None, "a", None),
    (3, 10.0, None, None, "a", None),
    (4, math.nan, 0.1, math.nan, "", None),
]
UNSEEN_ROWS = [
    (0, None, 2.1, 5.0, None, "x"),
    (1, 3.7, None, None, "unseen", None),
    (2, math.inf, 0.1, None, "", None),
]


def learn(spark, **options):
    train_df = spark.createDataFrame(TRAINING_ROWS, SCHEMA)
    return learn_feature_rules(
        train_df, ["x", "flat", "blank"], ["kind", "unset"], **options
    )


@pytest.mark.usefixtures("either_plan")
def test_reloaded_rules_impute_scale_and_encode_new_rows(spark, tmp_path):
    learn(spark, standardize=True).save(str(tmp_path))
    rules = FeatureRules.load(spark, str(tmp_path))
    features = [
        *map(rules.number, ["x", "flat", "blank"]),
        *map(rules.code, ["kind", "unset"]),
    ]
    median_z = (2.5 - 3.7) / math.sqrt(10.36)
    assert_rows_equal(
        rules.with_codes(spark.createDataFrame(UNSEEN_ROWS, SCHEMA)).select(
            "id", *features
        ),
        [
            (0, median_z, 2.0, None, 1, None),
            (1, 0.0, 0.0, None, -1, None),
            (2, median_z, 0.0, None, 0, None),
        ],
    )


def test_one_hot_encoding_is_all_zeros_for_unseen_category(spark):
    feature_names = ["x", "flat", "kind=", "kind=a", "kind=b"]
    expected = [
        [2.5, 2.1, 0.0, 1.0, 0.0],
        [3.7, 0.1, 0.0, 0.0, 0.0],
        [2.5, 0.1, 1.0, 0.0, 0.0],
    ]
    rules = learn(spark, one_hot=True)
    test_df = spark.createDataFrame(UNSEEN_ROWS, SCHEMA)
    assert [
        list(vector)
        for (vector,) in rules.with_codes(test_df).select(rules.vector()).collect()
    ] == expected
    encoded_df = rules.indicator_table(test_df, "id")
    assert_rows_equal(
        encoded_df,
        [
            (i, *pair)
            for i, values in enumerate(expected)
            for pair in zip(feature_names, values)
        ],
    )


def test_feature_vector_is_sparse_for_high_cardinality_category(spark):
    train_df = spark.range(500).selectExpr(
        "id / 2 AS x", "format_string('%03d', id) AS kind"
    )
    rules = learn_feature_rules(train_df, ["x"], ["kind"], one_hot=True)
    test_df = spark.createDataFrame(
        [(0.1, "007"), (2.0, "unseen")], "x double, kind string"
    )
    known, unseen = (
        vector
        for (vector,) in rules.with_codes(test_df).select(rules.vector()).collect()
    )
    assert (known.size, known.indices.tolist(), known.values.tolist()) == (
        501,
        [0, 8],
        [0.1, 1.0],
    )
    assert len(unseen.values) == 2 and unseen.toArray().tolist() == [2.0] + [0.0] * 500
