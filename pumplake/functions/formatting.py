"""String formatting of sensor values for documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_text(value: Column) -> Column:
    """Format a double as the shortest decimal string that round-trips, or as null, nan, inf or -inf.

    Magnitudes from 0.0001 up to 1e16 use fixed-point notation with at least one decimal place; others look like
    2.5e-05 and 1e+16. A plain cast already gives this between 0.001 and 1e7, which covers nearly all readings.
    """
    magnitude = F.abs(value)
    scientific = _format_shortest_scientific(value)
    fixed_point = F.regexp_replace(
        scientific.cast("decimal(38, 21)").cast("string"), r"(\.[0-9]+?)0*$", "$1"
    )
    return (
        F.when(
            ((magnitude >= 1e-3) & (magnitude < 1e7)) | (magnitude == 0.0),
            value.cast("string"),
        )
        .when(value.isNull(), "null")
        .when(F.isnan(value), "nan")
        .when(magnitude == float("inf"), F.when(value > 0, "inf").otherwise("-inf"))
        .when((magnitude >= 1e-4) & (magnitude < 1e16), fixed_point)
        .otherwise(scientific)
    )


def _format_shortest_scientific(value: Column) -> Column:
    """Format a double in the shortest scientific notation that round-trips.

    Java 17 can print extra digits outside the fixed-point range, so lower precisions are tried first. Any
    representation of up to 15 digits appears as the 15-digit one with trailing zeros.
    """
    *candidates, full_precision = (
        F.format_string(f"%.{digits - 1}e", value) for digits in (1, 15, 16, 17)
    )
    shortest = F.coalesce(
        *[F.when(text.cast("double") == value, text) for text in candidates],
        full_precision,
    )
    return F.regexp_replace(shortest, r"\.?0*e", "e")
