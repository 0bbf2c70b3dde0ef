"""Strict JSON parsing into variants, and lenient type conversion of variant values.

Unlike ``from_json``, a variant distinguishes a missing field from a JSON null, and the number 3 from the string "3".
Each ``as_...`` function returns null when the value cannot be converted.
"""

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numeric import finite, parse_number
from millrace.functions.temporal import parse_timestamp
from millrace.functions.text import isin_ignore_case

# Accepted boolean strings, in lowercase.
TRUE_TOKENS = ("1", "true", "t", "yes", "y", "on")
FALSE_TOKENS = ("0", "false", "f", "no", "n", "off")


def parse_json(spark: SparkSession, text: Column, data_type: str = "variant") -> Column:
    """Parse exactly one JSON value into a variant, or a ``data_type`` of variants. Return SQL null for other input.

    For duplicate object keys, the last value is used. Spark only supports this through a session config, which is
    enabled here and must stay enabled until the query has run.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark's parser ignores trailing content after the first value. To detect it, wrap the text in a JSON array with
    # its own hash as a sentinel: the sentinel is the second element only if there is no trailing content.
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )

    def unwrap(pair: Column) -> Column:
        return F.when(
            F.try_variant_get(pair, "$[1]", "bigint") == sentinel,
            F.try_variant_get(pair, "$[0]", data_type),
        )

    return _evaluate_once(wrapped, unwrap)


def get_json_field(value: Column, name: str) -> Column:
    """Return an object's field as a variant, or SQL null if it is missing or ``value`` is not an object."""
    return F.try_variant_get(value, f'$["{name}"]', "variant")


def as_list(value: Column) -> Column:
    """Convert a JSON array to an array of variants."""
    return value.try_cast("array<variant>")


def as_string(value: Column) -> Column:
    """Extract a JSON string. Numbers and booleans are not coerced."""
    return F.when(_is_string(value), value.try_cast("string"))


def as_number(value: Column) -> Column:
    """Convert a JSON number, numeric string or boolean (as 1 or 0) to a finite double."""
    return F.when(_is_string(value), parse_number(value.try_cast("string"))).otherwise(
        finite(value.try_cast("double"))
    )


def as_integer(value: Column) -> Column:
    """Convert an integral value that fits in 64 bits, such as 3, 3.0 or "3", to a bigint."""
    # Cast through decimal because doubles lose integer precision above 2^53.
    decimal_value = value.try_cast("string").try_cast("decimal(38,19)")
    is_integral = (as_number(value) % 1 == 0) & (decimal_value % 1 == 0)
    is_int_or_bool = F.schema_of_variant(value).isin("BIGINT", "BOOLEAN")
    return F.when(is_int_or_bool, value.try_cast("bigint")).when(
        is_integral, decimal_value.try_cast("bigint")
    )


def as_boolean(value: Column) -> Column:
    """Convert a JSON boolean, the number 1 or 0, or an unpadded boolean token (case-insensitive) to a boolean."""
    text = value.try_cast("string")
    number = value.try_cast("double")
    from_text = F.when(isin_ignore_case(text, TRUE_TOKENS), True).when(
        isin_ignore_case(text, FALSE_TOKENS), False
    )
    return (
        F.when(_is_string(value), from_text)
        .when(number == 1, True)
        .when(number == 0, False)
    )


def as_timestamp(value: Column) -> Column:
    """Parse a JSON date or datetime string as a ``timestamp_ntz``."""
    return _evaluate_once(value.try_cast("string"), parse_timestamp)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` only once even if it is referenced repeatedly."""
    return F.transform(F.array(value), func)[0]


def _is_string(value: Column) -> Column:
    return F.schema_of_variant(value) == "STRING"
