"""Pushdown predicates that use Parquet statistics to skip data that a lookup does not need.

The predicates may match extra rows. The subsequent join applies the exact condition.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumplake.functions.clock import HOUR, periods
from pumplake.functions.columns import named, quoted

# Maximum number of keys and time ranges listed in a predicate. Above these limits, coarser ranges are used.
LISTED_KEYS = 10_000
MAX_FILTER_RANGES = 32


def key_filter(keys: DataFrame) -> Column:
    """Build a predicate on the first column of ``keys`` that matches at least its values, including null."""
    name, dtype = keys.dtypes[0]
    column = named(name)
    if dtype == "timestamp":
        micros = F.unix_micros(column)
        return in_time_ranges(column, stretches(keys, micros, micros)) | column.isNull()
    # Hex literals need no escaping, and the whole IN list is sent to the JVM as a single string.
    values = [
        value
        for (value,) in keys.select(F.hex(column.cast("string")))
        .distinct()
        .take(LISTED_KEYS + 1)
    ]
    if len(values) > LISTED_KEYS:
        bounds = keys.select(F.min(column), F.max(column)).first()
        return column.between(*bounds) | column.isNull()
    literals = ", ".join(
        f"cast(string(X'{value}') AS {dtype})" for value in values if value is not None
    )
    is_listed = F.expr(f"{quoted(name)} IN ({literals})") if literals else F.lit(False)
    return is_listed | column.isNull() if None in values else is_listed


def stretches(df: DataFrame, first: Column, last: Column) -> list[tuple[int, int]]:
    """Merge the rows' intervals into at most ``MAX_FILTER_RANGES`` inclusive ranges, in microseconds.

    Collects one row per calendar hour to the driver.
    """
    hourly_ranges = sorted(
        df.filter(first <= last)
        .groupBy(periods(first, HOUR))
        .agg(F.min(first), F.max(last))
        .collect()
    )
    if not hourly_ranges:
        return []
    gaps, (_, min_start, max_end) = [], hourly_ranges[0]
    for _, start, end in hourly_ranges:
        if start - max_end > HOUR:
            gaps.append((max_end, start))
        max_end = max(max_end, end)
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_FILTER_RANGES - 1]
    )
    bounds = [min_start, *(bound for gap in widest_gaps for bound in gap), max_end]
    return list(zip(bounds[::2], bounds[1::2]))


def in_time_ranges(timestamp: Column, ranges: list[tuple[int, int]]) -> Column:
    """Return whether ``timestamp`` falls within any of the ``ranges``."""
    predicates = [
        timestamp.between(*(F.timestamp_micros(F.lit(bound)) for bound in time_range))
        for time_range in ranges
    ]
    return reduce(or_, predicates, F.lit(False))


def overlaps_time_ranges(
    first: Column, last: Column, ranges: list[tuple[int, int]]
) -> Column:
    """Return whether the interval from ``first`` to ``last``, in microseconds, overlaps any of the ``ranges``."""
    return reduce(
        or_, [(first <= end) & (last >= start) for start, end in ranges], F.lit(False)
    )
