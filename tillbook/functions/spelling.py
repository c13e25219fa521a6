"""Field parsers for the shop's CSV files.

A field is *missing* if it is null or one of ``MISSING_TOKENS``. A number has an optional sign,
digits and an optional fractional part; a date is ``M/d/yyyy H:mm`` with optional seconds, unless
the caller specifies another format. Spaces around numbers and dates are ignored. Any other field
is malformed (*unreadable*). The parsers return null for both missing and malformed fields and never
raise, whether or not the session is in ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_replace,
    substring_index,
    trim,
    try_to_timestamp,
    when,
)

from tillbook.functions.columns import as_column
from tillbook.functions.dates import to_utc_ntz
from tillbook.schema import PRICE_TYPE

MISSING_TOKENS = ("", "NA", "N/A", "NULL", "NaN")

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+(?:\.0+)? *\z"
_NUMBER_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"
_DATE_PATTERN = r"\A *([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4}) ([0-9]{1,2}(?::[0-9]{2}){1,2}) *\z"


def is_present(text: Column | str) -> Column:
    """Check that a field is neither null nor a missing-value token."""
    return coalesce(~as_column(text).isin(*MISSING_TOKENS), lit(False))


def parse_text(text: Column | str) -> Column:
    """Return the text unchanged, or null if it is missing."""
    return when(is_present(text), as_column(text))


def parse_whole_number(text: Column | str) -> Column:
    """Parse a quantity or ID. ``9829.0`` becomes 9829; ``1.5`` and bigint overflows become null."""
    text = as_column(text)
    return when(
        text.rlike(_INTEGER_PATTERN), substring_index(text, ".", 1).try_cast("long")
    )


def parse_price(text: Column | str) -> Column:
    """Parse a price, rounding half up to four decimal places; return null on overflow."""
    text = as_column(text)
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast(PRICE_TYPE))


def parse_timestamp(text: Column | str, date_format: str | None = None) -> Column:
    """A zone-less timestamp; null for impossible times such as ``2/30/2012 9:15``.

    ``date_format`` is a Spark datetime pattern without a zone, such as ``yyyy-MM-dd HH:mm:ss``.
    """
    text = as_column(text)
    if date_format:
        # Parse as UTC to avoid daylight saving time gaps in the session time zone.
        utc_text = concat(trim(text), lit("|Z"))
        return to_utc_ntz(try_to_timestamp(utc_text, lit(f"{date_format}|X")))
    iso_text = regexp_replace(text, _DATE_PATTERN, "$3-$1-$2 $4")
    return when(text.rlike(_DATE_PATTERN), iso_text.try_cast("timestamp_ntz"))


VALUE_PARSERS = {
    "quantity": parse_whole_number,
    "invoice_date": parse_timestamp,
    "unit_price": parse_price,
    "customer_id": parse_whole_number,
}


def parse_field(column_name: str, date_format: str | None = None) -> Column:
    """Parse an invoice line column from raw CSV text to its schema type."""
    if column_name == "invoice_date":
        return parse_timestamp(column_name, date_format)
    return VALUE_PARSERS.get(column_name, parse_text)(column_name)
