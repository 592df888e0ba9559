"""Strict parsers for raw strings. Invalid values become null instead of raising an error.

Spark's casts are too permissive for price data: they accept `2019` as a date, and `NaN`, `1d`
and `0x1p3` as numbers. Values are therefore validated against a regex before casting.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.functions.numeric import nan_to_null
from barloom.functions.text import empty_to_null

ISO_DATE = "YYYY-MM-DD"
ISO_ONLY = (ISO_DATE,)

_DATE_PARTS = {
    "YYYY": r"(?<year>(?!0000)\d{4})",
    "MM": r"(?<month>\d\d)",
    "DD": r"(?<day>\d\d)",
}
_DECIMAL = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"

# Integers below the first bound are exact as doubles; the second bound exceeds the int64 range.
_MAX_EXACT_DOUBLE_INT = 2.0**53
_INT64_OVERFLOW_BOUND = 1e19
# With more digits than this, a double may round up to the next integer. A decimal can also round
# up unless its fractional part is truncated after the 19th significant digit.
_DIGITS_IN_DOUBLE = 15
_EXCESS_DECIMALS_PATTERN = r"\A(?=.*\.)([+-]?[0.]*+(?:\.?\d){19}(?:\d*\.)?)\d*"


def _extract_full_match(col_name: str, pattern: str) -> Column:
    """Return the trimmed string if it fully matches `pattern`, otherwise null."""
    anchored_pattern = rf"\A\p{{IsWhite_Space}}*+({pattern})\p{{IsWhite_Space}}*+\z"
    return empty_to_null(F.regexp_extract(col_name, anchored_pattern, 1))


def _decimal_text(col_name: str) -> Column:
    """Return a valid decimal string, or a value that `try_cast` converts to null.

    The cast is already strict for strings that start with 1-9 and end with a digit, so nearly all
    prices take a fast path that skips the regex.
    """
    text = F.col(col_name)
    first_char = F.substring(text, 1, 1)
    last_char = F.substring(text, -1, 1)
    can_skip_regex = first_char.between("1", "9") & last_char.between("0", "9")
    return F.when(can_skip_regex, text).otherwise(
        _extract_full_match(col_name, _DECIMAL)
    )


def _date_pattern(date_format: str) -> str:
    """Build a regex from a format containing YYYY, MM and DD once each and no other letters."""
    tokens = re.findall("YYYY|MM|DD|.", date_format.upper())
    if sorted(filter(str.isalpha, tokens)) != sorted(_DATE_PARTS):
        raise ValueError(
            f"A date format has YYYY, MM and DD as its only letters: {date_format}"
        )
    return "".join(_DATE_PARTS.get(token) or re.escape(token) for token in tokens)


def _parse_date_candidates(col_name: str, date_formats: Sequence[str]) -> list[Column]:
    """Return one parsed date column per format, null unless the whole string is a valid date."""
    if not date_formats:
        raise ValueError("Name at least one date format")

    def to_iso_string(date_format: str) -> Column:
        pattern = _date_pattern(date_format)
        text = _extract_full_match(col_name, pattern)
        if date_format == ISO_DATE:
            return text
        return F.regexp_replace(text, pattern, "${year}-${month}-${day}")

    return [to_iso_string(date_format).try_cast("date") for date_format in date_formats]


def parse_date(col_name: str, date_formats: Sequence[str] = ISO_ONLY) -> Column:
    """Parse with the first format that yields a valid date. Each letter matches one digit."""
    return F.coalesce(*_parse_date_candidates(col_name, date_formats))


def date_format_index(col_name: str, date_formats: Sequence[str] = ISO_ONLY) -> Column:
    """Return the zero-based index of the format `parse_date` uses. Assumes the value parses."""
    *candidates, _ = _parse_date_candidates(col_name, date_formats)
    matches = [
        F.when(F.isnotnull(date), index) for index, date in enumerate(candidates)
    ]
    return F.coalesce(*matches, F.lit(len(candidates)))


def parse_number(col_name: str) -> Column:
    """Parse a finite decimal number with an optional sign and exponent but no digit separators."""
    number = _decimal_text(col_name).try_cast("double")
    # Zero times infinity is NaN. Unlike a `when`, this form lets Spark parse the string only once.
    return nan_to_null(number + 0 * number)


def parse_volume(col_name: str) -> Column:
    """Parse a decimal number as a long, truncating toward zero. Return null on overflow."""
    text = _decimal_text(col_name)
    number = text.try_cast("double")
    is_exact = (F.octet_length(col_name) <= _DIGITS_IN_DOUBLE) & (
        F.abs(number) < _MAX_EXACT_DOUBLE_INT
    )
    decimal = F.regexp_replace(text, _EXCESS_DECIMALS_PATTERN, "$1").try_cast(
        "decimal(38,19)"
    )
    return F.when(is_exact | (F.abs(number) < 1), number.try_cast("long")).when(
        F.abs(number) < _INT64_OVERFLOW_BOUND, decimal.try_cast("long")
    )
