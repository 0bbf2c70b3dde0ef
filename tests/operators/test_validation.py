import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from millrace.functions.json_values import parse_json
from millrace.operators import validation as v
from tests.support import get_executed_plan

ORDER = v.Record(
    {
        "id": v.integer(v.greater_than(0)),
        "buyer": v.Record(
            {"email": v.string(v.email_address()), "tier": v.one_of("free", "pro")}
        ),
        "lines": v.ListOf(
            v.Record(
                {"share": v.number(v.between(0, 1)), "notes": v.ListOf(v.string())}
            )
        ),
    }
)
# Synthetic order record.
VALID_RECORD = {
    "id": "7",
    "buyer": {"email": "a@b.example", "tier": "pro"},
    "lines": [{"share": 1, "notes": ["x"]}],
    "more": 1,
}


def checked(spark, documents, schema=ORDER):
    df = spark.createDataFrame(
        [(json.dumps(document),) for document in documents], "body string"
    )
    return v.validate(df, parse_json(spark, F.col("body")), schema)


def collect_errors(df):
    return [row[0] for row in df.select(v.format_errors(F.col("errors"))).collect()]


def test_valid_record_is_cast_to_schema_and_drops_undeclared_fields(spark):
    row = checked(spark, [VALID_RECORD]).first()
    assert row.errors == []
    assert row.value.asDict(True) == {
        "id": 7,
        "buyer": VALID_RECORD["buyer"],
        "lines": [{"share": 1.0, "notes": ["x"]}],
    }


def test_each_error_is_reported_once_with_its_field_path(spark):
    cases = [
        ([], "record:type"),
        (None, "record:type"),
        ({}, "id:missing,buyer:missing,lines:missing"),
        ({"id": None, "buyer": None, "lines": None}, "id:type,buyer:type,lines:type"),
        ({"id": 0, "buyer": [], "lines": {}}, "id:range,buyer:type,lines:type"),
        (VALID_RECORD | {"buyer": {}}, "buyer.email:missing,buyer.tier:missing"),
        (
            VALID_RECORD | {"buyer": {"email": 5, "tier": None}},
            "buyer.email:type,buyer.tier:enum",
        ),
        (
            VALID_RECORD | {"buyer": {"email": "a.b@c", "tier": "Pro"}},
            "buyer.email:email,buyer.tier:enum",
        ),
        (
            VALID_RECORD
            | {"lines": [3, {"notes": ["x", 1]}, {"share": 1.5, "notes": "x"}]},
            "lines.0:type,lines.1.share:missing,lines.1.notes.1:type,lines.2.share:range,lines.2.notes:type",
        ),
        ({"ID": 1, "buyer": VALID_RECORD["buyer"], "lines": []}, "id:missing"),
    ]
    assert collect_errors(checked(spark, [document for document, _ in cases])) == [
        errors for _, errors in cases
    ]


def test_email_requires_local_part_and_dot_after_first_at_sign(spark):
    cases = dict.fromkeys(["a@.", "a@b@c.d", "a\n@\n."], "")
    cases |= dict.fromkeys(["@b.c", "@a@b.c", "a.b"], "email:email")
    schema = v.Record({"email": v.string(v.email_address())})
    assert collect_errors(
        checked(spark, [{"email": email} for email in cases], schema)
    ) == list(cases.values())


def test_custom_checks_run_after_type_check_and_treat_null_as_failure(spark):
    schema = ORDER.with_check(
        "id", v.Check("odd", "must be odd", lambda value: F.when(value % 2 == 1, True))
    )
    documents = [VALID_RECORD | {"id": value} for value in (7, 8, "x", -2)]
    assert collect_errors(checked(spark, documents, schema)) == [
        "",
        "id:odd",
        "id:type",
        "id:range",
    ]


def test_custom_rewrites_affect_only_valid_output_values(spark):
    schema = ORDER.with_rewrite("buyer.tier", F.upper).with_rewrite("id", F.zeroifnull)
    valid_row, invalid_row = checked(
        spark, [VALID_RECORD, VALID_RECORD | {"id": "x"}], schema
    ).collect()
    assert (valid_row.value.buyer.tier, valid_row.errors, invalid_row.value.id) == (
        "PRO",
        [],
        None,
    )
    assert not ORDER.is_rewritten()


def test_custom_check_accepts_pandas_udf(spark):
    @F.pandas_udf("boolean")
    def is_lower_case(emails: pd.Series) -> pd.Series:
        return emails.str.islower()

    schema = ORDER.with_check(
        "buyer.email", v.Check("case", "must be in lower case", is_lower_case)
    )
    mixed_case_record = VALID_RECORD | {
        "buyer": {"email": "A@b.example", "tier": "pro"}
    }
    assert collect_errors(
        checked(spark, [VALID_RECORD, mixed_case_record], schema)
    ) == ["", "buyer.email:case"]


def test_rewrite_on_undeclared_path_raises_key_error():
    for path in ("nothing", "id.deeper"):
        with pytest.raises(KeyError):
            ORDER.with_rewrite(path, F.upper)


def test_filtering_on_errors_parses_each_body_once_without_a_shuffle(spark):
    plan = get_executed_plan(
        checked(spark, [VALID_RECORD])
        .where(F.size("errors") == 0)
        .where(F.col("value.id") > 1)
    )
    assert plan.count("parseJson") == 1 and "Exchange" not in plan
