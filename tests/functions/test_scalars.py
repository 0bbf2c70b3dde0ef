import math
import sys
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from millrace.functions import numeric, tails, temporal, text
from tests.support import assert_maps, evaluate


def test_parse_number(spark):
    valid_cases = {
        "3": 3,
        " 2 ": 2,
        "3.": 3,
        ".25": 0.25,
        "-1.29e4": -12900,
        "+1E-2": 0.01,
        "1e-999": 0,
    }
    invalid_inputs = [
        None,
        "",
        ".",
        "e5",
        "12,900",
        "10%",
        "15d",
        "2f",
        "NaN",
        "Infinity",
        "1e999",
        "0x1p3",
        "１２",
        "\t5",
        "5\n",
    ]
    assert_maps(
        spark, numeric.parse_number, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_integer(spark):
    cases = {
        " +7 ": 7,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "3.0": None,
        "1e3": None,
    }
    assert_maps(spark, numeric.parse_integer, cases)


def test_finite_preserves_finite_doubles_exactly(spark):
    finite_values = [0.1, -7.5, 5e-324, sys.float_info.max]
    assert (
        evaluate(
            spark,
            numeric.finite,
            [*finite_values, math.nan, math.inf, -math.inf, None],
            "double",
        )
        == finite_values + [None] * 4
    )


def test_only_negative_numbers_are_masked(spark):
    assert_maps(
        spark,
        numeric.mask_negative,
        {-0.5: None, 0.0: 0.0, 2.0: 2.0, None: None},
        "double",
    )


def test_ties_round_to_even(spark):
    assert_maps(
        spark, numeric.round_half_even, {0.5: 0, 1.5: 2, 2.5: 2, -2.5: -2}, "double"
    )
    assert_maps(
        spark, lambda x: numeric.round_half_even(x, 1), {0.25: 0.2, 0.75: 0.8}, "double"
    )


def test_parse_timestamps_and_dates(spark):
    valid_cases = {
        " 2024-02-29 ": datetime(2024, 2, 29),
        "2025-03-09 02:30": datetime(2025, 3, 9, 2, 30),
        "2025-11-02T01:30:59": datetime(2025, 11, 2, 1, 30, 59),
    }
    invalid_inputs = [
        "2025-02-30",
        "2025/10/03",
        "2025-10",
        "2025-1-3",
        "2025-01-01 25:00",
        "2025-01-01T10:00Z",
        "0000-01-01",
    ]
    assert_maps(
        spark, temporal.parse_timestamp, valid_cases | dict.fromkeys(invalid_inputs)
    )
    assert_maps(
        spark,
        temporal.parse_day,
        {"2025-11-03": date(2025, 11, 3), "2025-11-31": None, " 2025-11-0": None},
    )


def test_normalize_strips_only_unicode_whitespace(spark):
    whitespace = [
        chr(code)
        for code in range(0x3001)
        if chr(code).isspace() and not 0x1C <= code <= 0x1F
    ]
    assert sorted(text.WHITE_SPACE) == whitespace
    zero_width = "\N{ZERO WIDTH SPACE}"
    assert_maps(
        spark,
        text.normalize,
        {"\xa0\t CAFÉ  X\n": "café  x", zero_width: zero_width, "  ": "", None: None},
    )


def test_binary_labels(spark):
    cases = {" Yes\t": 1, "TRUE": 1, "1": 1, "No\xa0": 0, "false": 0, "0": 0}
    assert_maps(
        spark,
        text.binary_label,
        cases | dict.fromkeys(["y", "1.0", "yes no", "yeſ", "", None]),
    )


def test_missing_tokens_match_exactly(spark):
    assert_maps(
        spark,
        text.null_if_missing,
        {"NA": None, " ": None, "null": None, "na": "na", "  ": "  "},
    )


def test_map_lookup_returns_null_for_missing_key(spark):
    assert_maps(
        spark,
        lambda x: text.map_lookup(x, {"a": 1.5, "b": 2.0}),
        {"a": 1.5, "A": None, None: None},
    )
    assert_maps(spark, lambda x: text.map_lookup(x, {}), {"a": None})


def test_format_thousands(spark):
    cases = {1234567.0: "1,234,567원", -1000.5: "-1,000원", -0.4: "0원"}
    assert_maps(spark, lambda x: text.format_thousands(x, "원"), cases, "double")


@pytest.mark.parametrize(
    ("dof", "closed_form"),
    [
        (1, lambda t: 1 - 2 * math.atan(abs(t)) / math.pi),
        (2, lambda t: 1 - abs(t) / math.sqrt(2 + t * t)),
        (1e15, lambda t: math.erfc(abs(t) / math.sqrt(2))),
    ],
)
def test_student_t_tail_matches_closed_forms(spark, dof, closed_form):
    t_values = [0.0, 0.001, -0.5, 1.96, 12.0]
    actual = evaluate(
        spark, lambda t: tails.student_t_two_sided(t, F.lit(dof)), t_values, "double"
    )
    assert actual == pytest.approx([closed_form(t) for t in t_values], rel=1e-9, abs=0)


def test_student_t_tail_is_continuous_at_approximation_threshold(spark):
    below, above = (
        evaluate(
            spark,
            lambda t, dof=dof: tails.student_t_two_sided(t, F.lit(dof)),
            [0.5, 3.0, 30.0],
            "double",
        )
        for dof in (1e6, 1e6 + 1e-3)
    )
    assert below == pytest.approx(above, rel=1e-7, abs=0)


def test_chi_square_tail_matches_closed_form(spark):
    actual = evaluate(
        spark,
        lambda x: tails.chi_square_upper(x, F.lit(2)),
        [0.0, 3.0, 1200.0, 1400.0, None],
        "double",
    )
    assert actual.pop() is None
    assert actual == pytest.approx(
        [1, math.exp(-1.5), math.exp(-600), 0], rel=1e-9, abs=0
    )
