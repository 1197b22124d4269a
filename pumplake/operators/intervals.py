"""Interval operators: merge intervals, count the facts within them, and split them at calendar boundaries.

An interval is a row with the columns ``start`` and ``end``, both in microseconds since the epoch unless
documented otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumplake.functions.clock import DAY, day_start, local_day, local_month, periods
from pumplake.operators.running import with_running_totals
from pumplake.operators.spreading import spread


def _with_previous_max_end(
    intervals: DataFrame, keys: Sequence[str], width: int
) -> DataFrame:
    """Add ``reach``: the maximum ``end`` of the key's preceding intervals."""
    return with_running_totals(
        intervals,
        keys,
        F.col("start"),
        maxima={"reach": F.col("end")},
        ties=["end"],
        inclusive=False,
        width=width,
    )


def trim_overlaps(
    intervals: DataFrame, keys: Sequence[str], small: bool = False
) -> DataFrame:
    """Trim each key's closed intervals so they do not overlap, assigning any overlap to the earliest interval.

    Set ``small`` if every key is known to have few intervals, so that one window partition per key is enough.
    """
    if small:
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy("start", "end")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        with_max_end = intervals.withColumn(
            "reach", F.max("end").over(preceding_window)
        )
    else:
        with_max_end = _with_previous_max_end(intervals.distinct(), keys, DAY)
    trimmed = with_max_end.withColumn("start", F.greatest("start", F.col("reach") + 1))
    return trimmed.filter("start <= end").select(*intervals.columns)


def count_within_intervals(
    intervals: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    at: Column,
    **conditions: Column
) -> DataFrame:
    """Count the facts of the same key that fall in each distinct, half-open interval and meet each condition.

    Each count is the running count at the interval's end minus that at its start, computed per day. Facts are
    never joined to individual intervals, so overlapping intervals cause no row explosion.
    """
    days = F.sequence(periods(F.col("start"), DAY), periods(F.col("end") - 1, DAY))
    interval_days = intervals.withColumn("_day", F.explode(days))
    bounds = interval_days.selectExpr(
        "*",
        "inline(array(struct(start AS _at, -1 AS _sign), struct(end AS _at, 1 AS _sign)))",
    )
    row_count = facts.count()
    day_keys = [*keys, "_day"]
    covered_days = spread(
        interval_days.select(*day_keys), row_count, *day_keys
    ).distinct()
    fact_counts = (
        spread(
            facts.withColumns({"_at": at, "_day": periods(at, DAY)}),
            row_count,
            *day_keys
        )
        .join(covered_days.hint("shuffle_hash"), day_keys)
        .groupBy(*keys, "_day", "_at")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
    preceding_window = (
        Window.partitionBy(*keys, "_day")
        .orderBy("_at")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        spread(
            bounds.unionByName(fact_counts, allowMissingColumns=True),
            row_count,
            *day_keys
        )
        .withColumns(
            {
                name: F.zeroifnull(F.sum(name).over(preceding_window)) * F.col("_sign")
                for name in conditions
            }
        )
        .filter("_sign IS NOT NULL")
        .groupBy(*intervals.columns)
        .agg(*[F.sum(name).alias(name) for name in conditions])
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    sums: Sequence[str] = (),
    width: int = DAY,
) -> DataFrame:
    """Transitively merge each key's overlapping or touching intervals, summing the ``sums`` columns.

    The bounds may use any integer unit, as long as ``width`` uses the same one. Intervals with the same start are
    combined, then merged within each slice. Only a slice's first and last results can merge with other slices,
    so only those are shuffled into a single partition per key.
    """
    slice_window = Window.partitionBy("_slice", "_key").orderBy("start", "end")
    new_interval_flag = F.expr("int(reach IS NULL OR start > reach)")
    base_aggs = [F.max("end").alias("end"), *[F.sum(name).alias(name) for name in sums]]
    merge_aggs = [F.min("start").alias("start"), *base_aggs]
    partially_merged = (
        _with_previous_max_end(
            intervals.groupBy(*keys, "start").agg(*base_aggs), keys, width
        )
        .withColumn("_piece", F.sum(new_interval_flag).over(slice_window))
        .groupBy("_slice", "_key", "_piece")
        .agg(*merge_aggs)
    )

    is_new_interval = F.col("_piece") > 0
    is_within_slice = is_new_interval & (
        periods(F.col("end"), width) == F.col("_slice")
    )
    cross_slice_window = Window.partitionBy("_key", "_home").orderBy("_slice", "_piece")
    return (
        partially_merged.withColumn("_home", F.when(is_within_slice, F.col("_slice")))
        .withColumn(
            "_merged", F.sum(is_new_interval.cast("int")).over(cross_slice_window)
        )
        .groupBy("_key", "_home", "_merged")
        .agg(*merge_aggs)
        .select("_key.*", "start", "end", *sums)
    )


def split_by_day(intervals: DataFrame, timezone: str, day_col: str) -> DataFrame:
    """Split half-open intervals of positive length at local midnight, adding each part's date as ``day_col``."""
    first, last = (
        local_day(F.timestamp_micros(F.expr(bound)), timezone)
        for bound in ("start", "end - 1")
    )
    days = F.transform(
        F.sequence(F.lit(0), F.datediff(last, first)),
        lambda offset: F.date_add(first, offset),
    )
    return _clip_to_days(
        intervals.withColumn(day_col, F.explode(days)),
        F.col(day_col),
        F.date_add(day_col, 1),
        timezone,
    )


def split_by_month(intervals: DataFrame, timezone: str, month_col: str) -> DataFrame:
    """Like ``split_by_day``, but at local month boundaries; ``month_col`` is the first day of each part's month."""
    first, last = (
        local_month(F.timestamp_micros(F.expr(bound)), timezone)
        for bound in ("start", "end - 1")
    )
    month_diff = (F.year(last) - F.year(first)) * 12 + F.month(last) - F.month(first)
    months = F.transform(
        F.sequence(F.lit(0), month_diff), lambda offset: F.add_months(first, offset)
    )
    return _clip_to_days(
        intervals.withColumn(month_col, F.explode(months)),
        F.col(month_col),
        F.add_months(month_col, 1),
        timezone,
    )


def _clip_to_days(
    intervals: DataFrame, start_day: Column, end_day: Column, timezone: str
) -> DataFrame:
    bounds = {
        "start": F.greatest("start", F.unix_micros(day_start(start_day, timezone))),
        "end": F.least("end", F.unix_micros(day_start(end_day, timezone))),
    }
    return intervals.withColumns(bounds).filter("start < end")
