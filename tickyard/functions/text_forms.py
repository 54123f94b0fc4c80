"""Strict string parsers. Leading and trailing spaces are ignored; malformed input returns null.

Spark's casts are too lenient for warehouse data: they accept ``NaN``, ``12d`` or ``2025-1``. Each parser
therefore validates the format first, then relies on the cast to check ranges and calendar dates.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    forall,
    get,
    substring_index,
    when,
)

from tickyard.functions.prices import finite_or_null, is_finite
from tickyard.functions.times import SECOND, from_epoch

_NUMBER_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_INTEGER_PATTERN = r"[+-]?\d+"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_DATETIME_PATTERN = _DATE_PATTERN + r"[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_EPOCH_SECONDS_PATTERN = r"\d{1,10}"
# Integers gain this suffix when they pass through a floating-point column.
_ZERO_FRACTION_PATTERN = r"(?:\.0)?"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *{pattern} *\z")


def _parse_integer_part(text: Column) -> Column:
    return substring_index(text, ".", 1).try_cast("bigint")


def to_double(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign, fraction and exponent."""
    return finite_or_null(
        when(_matches_pattern(text, _NUMBER_PATTERN), text).try_cast("double")
    )


def to_bigint(text: Column) -> Column:
    """Parse a 64-bit integer with an optional sign and an optional ``.0`` suffix."""
    return when(
        _matches_pattern(text, _INTEGER_PATTERN + _ZERO_FRACTION_PATTERN),
        _parse_integer_part(text),
    )


def to_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return when(_matches_pattern(text, _DATE_PATTERN), text.try_cast("date"))


def to_timestamp(text: Column) -> Column:
    """Parse epoch seconds, or ``yyyy-MM-dd HH:mm:ss`` with a space or T separator and up to six fractional digits."""
    return coalesce(
        when(_matches_pattern(text, _DATETIME_PATTERN), text.try_cast("timestamp_ntz")),
        when(
            _matches_pattern(text, _EPOCH_SECONDS_PATTERN + _ZERO_FRACTION_PATTERN),
            from_epoch(_parse_integer_part(text), SECOND),
        ),
    )


def to_doubles(texts: Column) -> Column:
    """Parse a string array as finite doubles. The whole array is null if any element is invalid."""
    return _cast_string_array(texts, "double", r"[-+.\deE ]")


def to_integers(texts: Column) -> Column:
    """Parse a string array as signed 64-bit integers. The whole array is null if any element is invalid."""
    return _cast_string_array(texts, "bigint", r"[-+\d ]")


def _cast_string_array(texts: Column, element_type: str, allowed_chars: str) -> Column:
    """Validate and cast a string array. Casts are strict within ``allowed_chars``, so one regex check suffices."""
    values = when(
        array_join(texts, "").rlike(rf"\A{allowed_chars}*\z"), texts
    ).try_cast(f"array<{element_type}>")
    # Filter a single-element wrapper array to validate and return the values without evaluating them twice.
    return get(F.filter(F.array(values), lambda array: forall(array, is_finite)), 0)


PARSERS_BY_TYPE = {
    "double": to_double,
    "bigint": to_bigint,
    "date": to_date,
    "timestamp_ntz": to_timestamp,
}
