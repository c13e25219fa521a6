"""Split the shop's CSV text into records and fields when Spark's CSV reader is unsuitable.

Spark's reader applies a single header to all files and cannot distinguish a record with missing
fields from one with trailing empty fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    decode,
    lit,
    regexp_extract_all,
    split,
    when,
)

ENCODING = "ISO-8859-1"

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
# A quote opens a quoted field only at the start of a field, so a stray quote affects one record.
_RECORD_PATTERN = rf'(?:(?<![^,\n]){_QUOTED_FIELD_PATTERN}|[^"\r\n]++|"|\r(?!\n))++'
_FIELD_AND_COMMA_PATTERN = rf"({_QUOTED_FIELD_PATTERN}(?=,)|[^,]*+),"


def split_records(content: str) -> Column:
    """Decode a file's binary content and split it into records, skipping empty lines."""
    return regexp_extract_all(decode(content, ENCODING), lit(_RECORD_PATTERN), 0)


def split_fields(record: str) -> Column:
    """Split a record into fields, preserving their quotes."""
    matches = regexp_extract_all(
        concat(record, lit(",")), lit(_FIELD_AND_COMMA_PATTERN)
    )
    return when(col(record).contains('"'), matches).otherwise(split(record, ","))


def unquote(field: str) -> str:
    """Return a SQL expression that strips a field's outer quotes and unescapes doubled quotes."""
    unescaped = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""IF({field} LIKE '"%"', {unescaped}, {field})"""
