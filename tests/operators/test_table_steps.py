"""Tests for type inference, imputation, table-level validation and SQL execution."""

import pytest
from pyspark.sql import functions as F

from millrace.errors import MissingColumnsError, RefusedError
from millrace.operators.coercion import with_inferred_types
from millrace.operators.imputation import (
    fit_median_imputer,
    fit_median_imputer_from_counts,
)
from millrace.operators.quantiles import count_values
from millrace.operators.sql import run_sql
from millrace.operators.table_rules import require_no_violations, require_columns
from tests.support import assert_rows_equal, collect_rows

PRICES = [
    ("a", 1.0),
    ("a", None),
    ("a", None),
    ("a", None),
    ("b", 8.0),
    ("b", 10.0),
    (None, 20.0),
    ("c", None),
]


def test_type_inference_considers_all_rows(spark):
    columns = ["whole", "a.fraction", "word", "huge", "nothing"]
    rows = [("1", "1", "1", "1", "NA")] * 500 + [
        ("N/A", "1.5", "x", "9223372036854775808", "")
    ]
    typed_df = with_inferred_types(spark.createDataFrame(rows, columns), columns)
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "double",
        "string",
    ]
    assert collect_rows(typed_df)[-1] == (None, 1.5, "x", 2.0**63, None)


@pytest.mark.usefixtures("either_plan")
def test_imputer_uses_fallback_for_null_unseen_and_empty_groups(spark):
    imputer = fit_median_imputer(
        spark.createDataFrame(PRICES, "key string, x double"), "key", "x"
    )
    fallback_rows = [(key, None) for key in ("c", "new", None)]
    new_df = spark.createDataFrame(
        [("a", 0.0), ("b", None), *fallback_rows], "key string, x double"
    )
    expected = [("a", 0.0, 1.0, "own"), ("b", 9.0, 9.0, "group")]
    expected += [(key, 9.0, None, "fallback") for key, _ in fallback_rows]
    assert_rows_equal(imputer.explain(new_df), expected)


def test_fallback_median_changes_when_computed_after_group_imputation(spark):
    counts = count_values(
        spark.createDataFrame(PRICES, "key string, x double"), ["key"], "x"
    )
    assert [
        fit_median_imputer_from_counts(counts, "key", "x", after_fill).fallback
        for after_fill in (False, True)
    ] == [9.0, 1.0]


def test_missing_columns_are_reported_in_sorted_order(spark):
    with pytest.raises(MissingColumnsError, match="columns: ID, a, z$"):
        require_columns(spark.range(1), ["z", "id", "a", "ID"])


def test_validation_error_counts_each_row_once_and_lists_only_violated_rules(spark):
    id_col = F.col("id")
    require_no_violations(spark.range(5), {"negative": id_col < 0})
    with pytest.raises(RefusedError) as exc_info:
        require_no_violations(
            spark.range(5),
            {"negative": id_col < 0, "large": id_col > 2, "even": id_col % 2 == 0},
        )
    assert (exc_info.value.violations, exc_info.value.bad_rows) == (
        {"large": 2, "even": 3},
        4,
    )


def test_parameter_binding_prevents_sql_injection(spark):
    payload = "x' OR '1' = '1"
    tables = {"notes": spark.createDataFrame([("x",), (payload,)], "text string")}
    query = "WITH found AS (SELECT * FROM notes WHERE text = :wanted) SELECT text, :k * 2 FROM found"
    assert collect_rows(
        run_sql(spark, query, tables, {"wanted": payload, "k": 1.5})
    ) == [(payload, 3.0)]
    assert not spark.catalog.tableExists("notes")


def test_run_sql_preserves_existing_temp_view_with_same_name(spark):
    spark.range(3).createOrReplaceTempView("numbers")
    assert (
        run_sql(
            spark, "SELECT count(*) FROM numbers", {"numbers": spark.range(8)}
        ).first()[0]
        == 8
    )
    assert spark.table("numbers").count() == 3
    spark.catalog.dropTempView("numbers")
