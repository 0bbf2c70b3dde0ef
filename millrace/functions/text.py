"""String normalization, decoding and formatting."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property. Spark's built-in trim removes only the ASCII space.
WHITE_SPACE = (
    " \t\n\x0b\x0c\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Common missing-value markers in exported tables.
MISSING_TOKENS = ("", " ", "NA", "N/A", "null")

# Extended list of missing-value markers written by spreadsheets and statistical software.
SPREADSHEET_MISSING_TOKENS = (
    *("NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>"),
    *("#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)

# Accepted binary labels, in lowercase.
POSITIVE_LABELS = ("yes", "true", "1")
NEGATIVE_LABELS = ("no", "false", "0")


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize(text: Column) -> Column:
    """Trim and lowercase text so that manually entered labels compare equal."""
    return F.lower(strip(text))


def null_if_missing(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace values that exactly match one of ``tokens`` with null."""
    return F.when(~text.isin(*tokens), text)


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def isin_ignore_case(
    text: Column, tokens: Sequence[str], padded: bool = False
) -> Column:
    """Check if text matches one of the ASCII ``tokens``, ignoring case. ``padded`` allows surrounding whitespace."""
    padding = r"\p{IsWhite_Space}*+" if padded else ""
    return text.rlike(rf"\A{padding}(?i:{'|'.join(tokens)}){padding}\z")


def binary_label(text: Column) -> Column:
    """Encode yes/true/1 as 1 and no/false/0 as 0, ignoring case and surrounding whitespace; null otherwise."""
    negative, positive = (
        isin_ignore_case(text, labels, padded=True)
        for labels in (NEGATIVE_LABELS, POSITIVE_LABELS)
    )
    return F.when(negative, 0).when(positive, 1)


def map_lookup(key: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up ``key`` in a small mapping, returning null if absent. Use a lookup join if the mapping can grow."""
    if not mapping:
        return F.lit(None)
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), key
    )


def format_thousands(number: Column, unit: str = "", decimals: int = 0) -> Column:
    """Format a number with comma thousands separators and a unit suffix, such as '1,234,567원'."""
    # Round first and add zero so that small negative numbers are not formatted as '-0'.
    return F.concat(
        F.format_number(F.bround(number, decimals) + 0, decimals), F.lit(unit)
    )
