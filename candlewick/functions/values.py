"""Parse typed values from trimmed cell text, and clean, bin and format them.

Spark's casts are too permissive for data files (they accept ``NaN``, ``1d`` and ``2024-1``), so
each parser validates the format first. Invalid text returns null, with ANSI mode on or off.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_NUMBER = rf"\A{_DECIMAL}(?:[eE][+-]?[0-9]++)?\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]

AMOUNT_TYPE = "decimal(20,2)"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def number(text: Column) -> Column:
    """Parse a decimal number with optional sign, fraction and exponent as a finite double."""
    parsed = F.when(text.rlike(_NUMBER), text).try_cast("double")
    return F.nullif(F.nullif(parsed, F.lit(math.inf)), F.lit(-math.inf))


def _parse_decimal(text: Column, decimal_type: str) -> Column:
    """Parse a number as ``decimal_type``, rounding half up. The scale must be at most 2."""
    parsed = text.try_cast(decimal_type)
    # Casting a value like 1e-999999999 to decimal would expand all its zeros before rounding.
    is_near_zero = F.abs(text.try_cast("double")) < 0.001
    with_exponent = F.when(is_near_zero, F.lit(0).cast(decimal_type)).otherwise(parsed)
    return F.when(text.rlike(rf"\A{_DECIMAL}\z"), parsed).when(
        text.rlike(_NUMBER), with_exponent
    )


def whole_number(text: Column) -> Column:
    """Parse an integer value that fits in 64 bits, including forms like ``12.0`` or ``1e3``."""
    rounded = _parse_decimal(text, "decimal(20,0)").try_cast("bigint")
    lossless = _significant_digits(text) == _significant_digits(rounded.cast("string"))
    return F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint")).when(
        lossless, rounded
    )


def _significant_digits(text: Column) -> Column:
    return F.btrim(F.regexp_replace(text, r"[eE].*|[^0-9]", ""), F.lit("0"))


def amount(text: Column) -> Column:
    """Parse a monetary amount with optional thousands separators, rounded half up to 2 places."""
    return _parse_decimal(F.replace(text, F.lit(",")), AMOUNT_TYPE)


def iso_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(_ISO_DATE), text).try_cast("date")


def period_end(text: Column) -> Column:
    """Parse a reporting period's end date from a date, midnight timestamp or month (``Mar-16``)."""
    month = F.array_position(F.lit(_MONTHS), F.substring(text, 1, 3)).cast("int")
    year = 2000 + F.substring(text, 5, 2).try_cast("int")
    return F.when(
        text.rlike(rf"\A(?:{'|'.join(_MONTHS)})-[0-9]{{2}}\z"),
        F.last_day(F.make_date(year, month, F.lit(1))),
    ).otherwise(iso_date(F.regexp_replace(text, r" 00:00:00\z", "")))


def format_decimal(value: Column, places: int) -> Column:
    """Format ``value`` with exactly ``places`` decimal places, preserving nulls."""
    return F.when(value.isNotNull(), F.format_string(f"%.{places}f", value))


def bin_index(value: Column, max_bin: int) -> Column:
    """Floor ``value`` to a bin index, clamped between 0 and ``max_bin``."""
    return F.floor(
        F.when(value < 0, 0).when(value > max_bin, max_bin).otherwise(value)
    ).cast("int")


def first_null_reason(columns_by_reason: Mapping[str, str], default: str) -> Column:
    """Return the first reason whose column is null, or ``default`` if none is null."""
    reasons = [
        F.when(F.isnull(name), reason) for reason, name in columns_by_reason.items()
    ]
    return F.coalesce(*reasons, F.lit(default))
