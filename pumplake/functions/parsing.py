"""Strict parsing of exported text into timestamps and numbers.

Spark's casts are lenient: they trim whitespace, assume a missing offset and accept words like 'inf'. Values are
validated against an exact pattern first, so a malformed cell never turns into a plausible value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal with optional sign and exponent, or NaN.
NUMBER_PATTERN = r"(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN)"


def _build_range_pattern(limit: int) -> str:
    """Build a regex for integers from 0 to ``limit``: smaller ones are shorter or first differ by a lower digit."""
    digits = str(limit)
    lower_patterns = [
        f"{digits[:index]}[0-{int(digit) - 1}][0-9]{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    return f"0*(?:[0-9]{{1,{len(digits) - 1}}}|{'|'.join(lower_patterns)}|{digits})(?![0-9])"


# An integer in the signed 64-bit range.
INTEGER_PATTERN = (
    rf"(?:\+?{_build_range_pattern(2**63 - 1)}|-{_build_range_pattern(2**63)})"
)

BOOLEAN_PATTERN = "(?i:true|false)"

_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_WITH_OFFSET_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}(?::?[0-9]{2})?"


def parse_instant(text: Column, allow_t: bool = False) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` plus an offset like -06:00, -0600 or -06 as a timestamp; anything else is null.

    With ``allow_t``, T is also accepted as the separator between date and time.
    """
    separator = "[ T]" if allow_t else " "
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN}{separator}{_TIME_WITH_OFFSET_PATTERN}\z"),
        text.try_cast("timestamp_ltz"),
    )


def is_number(text: Column) -> Column:
    """Return whether the entire string matches ``NUMBER_PATTERN``."""
    return text.rlike(rf"\A{NUMBER_PATTERN}\z")


def infer_narrowest_type(text: Column) -> Column:
    """Aggregate function: return the first of bigint, double, boolean and string to fit all values; null if all are null."""
    type_patterns = {
        "bigint": INTEGER_PATTERN,
        "double": NUMBER_PATTERN,
        "boolean": BOOLEAN_PATTERN,
    }
    matching_types = [
        F.when(F.bool_and(text.rlike(rf"\A{pattern}\z")), data_type)
        for data_type, pattern in type_patterns.items()
    ]
    return F.coalesce(*matching_types, F.when(F.count(text) > 0, "string"))


def find_common_type(*data_types: str | None) -> str:
    """Return a type that can hold values of all the given types. None denotes a column with no values."""
    distinct_types = set(data_types) - {None}
    return (
        distinct_types.pop()
        if len(distinct_types) == 1
        else "double" if distinct_types == {"bigint", "double"} else "string"
    )
