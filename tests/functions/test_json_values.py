import json
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from millrace.functions import json_values
from tests.support import assert_maps, evaluate

NON_SCALAR_CASES = dict.fromkeys(["null", "[1]", '{"a": 1}'])


def test_parse_json_requires_single_complete_value(spark):
    valid_cases = {
        ' {"a": 1}\r\n': '{"a":1}',
        "null": "null",
        '"x"': '"x"',
        '{"a": {"b": 1, "b": 2}}': '{"a":{"b":2}}',
    }
    # Synthetic inputs, deliberately malformed for this test.
    invalid_inputs = [
        None,
        "",
        " ",
        "{} x",
        "{}{}",
        "1,2",
        "1]",
        "{}] [",
        "[1,]",
        "{'a': 1}",
        "NaN",
        "01",
        '"a\tb"',
        '{"a": 1',
    ]
    assert_maps(
        spark,
        lambda text: F.to_json(json_values.parse_json(spark, text)),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_parse_json_matches_stdlib_on_fuzzed_documents(spark):
    rng = random.Random(11)

    def make_document(depth):
        if depth == 0 or rng.random() < 0.3:
            return rng.choice(
                ["0", "-12", "2.5", "true", "null", '""', '"a\\"b"', '"\\u00e9가"']
            )
        values = [make_document(depth - 1) for _ in range(rng.randrange(5))]
        if rng.random() < 0.4:
            return f"[{', '.join(values)}]"
        return (
            "{" + ",".join(f'"{rng.choice("abc")}": {value}' for value in values) + "}"
        )

    def mutate(text):
        position = rng.randrange(len(text) + 1)
        return (
            text[:position]
            + rng.choice(["", "", "", *' \n,:"[]{}0-.x'])
            + text[position + rng.randrange(2) :]
        )

    def try_load_json(text):
        try:
            return [json.loads(text)]
        except (TypeError, ValueError):
            return None

    documents = [mutate(make_document(3)) for _ in range(3000)]
    parsed = evaluate(
        spark, lambda text: F.to_json(json_values.parse_json(spark, text)), documents
    )
    assert list(map(try_load_json, parsed)) == list(map(try_load_json, documents))


@pytest.mark.parametrize(
    ("convert", "cases"),
    [
        (
            json_values.as_string,
            {'""': "", '" a\\n"': " a\n", '"null"': "null", "3": None, "true": None},
        ),
        (
            json_values.as_number,
            {
                "2.5": 2.5,
                '" 1e2"': 100,
                "true": 1,
                '"true"': None,
                '"NaN"': None,
                "1e400": None,
            },
        ),
        (
            json_values.as_integer,
            {
                "3": 3,
                "3.0": 3,
                '"3"': 3,
                '" 3e2 "': 300,
                "1E3": 1000,
                "false": 0,
                '"9007199254740993"': 2**53 + 1,
            }
            | dict.fromkeys(
                [
                    "3.5",
                    '"3.5"',
                    "1e-30",
                    "9223372036854775808",
                    "1e30",
                    '"3d"',
                    '""',
                    '"true"',
                ]
            ),
        ),
        (
            json_values.as_boolean,
            {
                "true": True,
                "1": True,
                "1.0": True,
                '"On"': True,
                '"t"': True,
                "0": False,
                '"OFF"': False,
            }
            | dict.fromkeys(["2", "0.5", '" true"', '"1.0"', '"maybe"']),
        ),
        (
            json_values.as_timestamp,
            {
                '"2025-10-01T09:00"': datetime(2025, 10, 1, 9),
                '"2025-10"': None,
                "2025": None,
            },
        ),
    ],
    ids=["string", "number", "integer", "boolean", "timestamp"],
)
def test_lenient_conversions(spark, convert, cases):
    assert_maps(
        spark,
        lambda text: convert(json_values.parse_json(spark, text)),
        cases | NON_SCALAR_CASES,
    )
