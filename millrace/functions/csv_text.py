"""Split whole CSV documents stored in a string column into records and fields.

Spark's CSV reader requires the same header in all files and ``from_csv`` parses a single record, so documents with
differing headers are parsed with these expressions. The dialect is RFC 4180: quotes are doubled, backslash is literal.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers never backtrack, so matching takes linear time and constant stack on fields of any length.
_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"


def strip_byte_order_mark(text: Column) -> Column:
    """Remove one leading byte-order mark."""
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def records(document: Column) -> Column:
    """Split a document into raw records, including the header. Records end in LF or CRLF; empty lines are skipped."""
    return F.regexp_extract_all(strip_byte_order_mark(document), F.lit(_RECORD), 0)


def parse_header_names(document: Column) -> Column:
    """Return the unquoted column names from the first record, or an empty array for a null or empty document."""
    first_record = F.regexp_extract(strip_byte_order_mark(document), _RECORD, 0)
    return F.when(
        first_record != "", F.transform(fields(first_record), unquote)
    ).otherwise(F.array())


def fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
