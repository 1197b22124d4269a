"""Downtime metrics derived from the operators' stoppage reports."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumplake.functions.clock import (
    HOUR,
    to_epoch_micros,
    sum_durations,
    micros_to_hours,
    local_month,
    interval_end_micros,
)
from pumplake.functions.columns import is_unplanned, label_or_unknown
from pumplake.operators.intervals import split_by_day, split_by_month, merge_intervals
from pumplake.operators.running import with_running_totals
from pumplake.schema import FIELD_ZONE, RUN_END, RUN_START, STOP_END, STOP_START, WELL


def to_stoppage_intervals(stoppages: DataFrame, *extra_columns: Column) -> DataFrame:
    """Convert reports with a positive duration to per-well ``start`` and ``end`` intervals in epoch microseconds."""
    bounds = F.unix_micros(STOP_START).alias("start"), F.unix_micros(STOP_END).alias(
        "end"
    )
    return stoppages.filter(F.col(STOP_START) < F.col(STOP_END)).select(
        WELL, *bounds, *extra_columns
    )


def merge_stoppages(stoppages: DataFrame) -> DataFrame:
    """Merge each well's overlapping or adjacent reports, adding a ``reports`` count and an ``unplanned`` flag."""
    reports = to_stoppage_intervals(
        stoppages,
        F.lit(1).alias("reports"),
        is_unplanned().cast("int").alias("unplanned"),
    )
    merged = merge_intervals(reports, [WELL], sums=["reports", "unplanned"])
    return merged.withColumn("unplanned", F.col("unplanned") > 0)


def build_downtime_episodes(stoppages: DataFrame) -> DataFrame:
    """Build each well's downtime episodes. An episode is unplanned if any of its reports is."""
    bounds = F.timestamp_micros("start").alias("episode_start"), F.timestamp_micros(
        "end"
    ).alias("episode_end")
    return merge_stoppages(stoppages).select(WELL, *bounds, "reports", "unplanned")


def compute_monthly_availability(
    runs: DataFrame, stoppages: DataFrame, as_of: datetime, timezone: str = FIELD_ZONE
) -> DataFrame:
    """Compute availability per well and local month: the fraction of pump-installed time not lost to stoppages.

    The overlap of installed and stopped time is computed by inclusion-exclusion (both durations minus their union),
    which avoids joining runs to stoppages.
    """
    bounds = F.unix_micros(RUN_START).alias("start"), interval_end_micros(
        RUN_END
    ).alias("end")
    run_intervals = runs.select(WELL, *bounds, F.lit("installed").alias("kind"))
    intervals = (
        run_intervals.union(to_stoppage_intervals(stoppages, F.lit("stopped")))
        .withColumn("end", F.least("end", F.lit(to_epoch_micros(as_of))))
        .filter("start < end")
        .withColumn("kind", F.explode(F.array("kind", F.lit("either"))))
    )
    kinds = ["installed", "stopped", "either"]
    duration_sums = [
        F.expr(f"sum(if(kind = '{kind}', end - start, 0)) AS {kind}") for kind in kinds
    ]
    downtime = F.expr("installed + stopped - either")
    return (
        split_by_month(
            merge_intervals(intervals, [WELL, "kind"]), timezone, "month_start"
        )
        .groupBy(WELL, "month_start")
        .agg(*duration_sums)
        .filter("installed > 0")
        .select(
            WELL,
            "month_start",
            micros_to_hours(F.col("installed")).alias("installed_hours"),
            micros_to_hours(downtime).alias("stopped_hours"),
            ((F.col("installed") - downtime) / F.col("installed")).alias(
                "availability"
            ),
        )
    )


def rank_causes_by_month(stoppages: DataFrame, timezone: str = FIELD_ZONE) -> DataFrame:
    """Rank causes by downtime within each local month, with their cumulative share. Duplicate reports count once."""
    month = local_month(F.timestamp_micros("start"), timezone).alias("month_start")
    month_window = Window.partitionBy("month_start")
    rank_window = month_window.orderBy(F.desc("length"), "cause").rowsBetween(
        Window.unboundedPreceding, 0
    )
    cumulative_share = F.sum("length").over(rank_window).cast("double") / F.sum(
        "length"
    ).over(month_window).cast("double")
    return (
        to_stoppage_intervals(
            stoppages, label_or_unknown("categoria_secundaria").alias("cause")
        )
        .distinct()
        .groupBy(month, "cause")
        .agg(
            F.count("*").alias("stoppages"),
            F.count_distinct(WELL).alias("wells"),
            sum_durations(F.expr("end - start")).alias("length"),
        )
        .withColumn("downtime_hours", micros_to_hours(F.col("length")))
        .withColumns(
            {
                "cause_rank": F.row_number().over(rank_window),
                "cumulative_share": cumulative_share,
            }
        )
        .drop("length")
    )


def rank_wells_by_unplanned_downtime(
    stoppages: DataFrame, top_n: int = 10, timezone: str = FIELD_ZONE
) -> DataFrame:
    """Return the ``top_n`` wells in each local month by total duration of unplanned episodes."""
    rank_window = Window.partitionBy("month_start").orderBy(
        F.desc("length"), F.desc("episodes"), WELL
    )
    return (
        split_by_month(
            merge_stoppages(stoppages).filter("unplanned"), timezone, "month_start"
        )
        .groupBy("month_start", WELL)
        .agg(F.expr("sum(end - start) AS length"), F.count("*").alias("episodes"))
        .withColumn("well_rank", F.row_number().over(rank_window))
        .filter(F.col("well_rank") <= top_n)
        .select(
            "month_start",
            "well_rank",
            WELL,
            micros_to_hours(F.col("length")).alias("downtime_hours"),
            "episodes",
        )
    )


def compute_daily_peak_stoppages(
    stoppages: DataFrame, timezone: str = FIELD_ZONE
) -> DataFrame:
    """Compute the peak number of concurrently stopped wells per local day, and when that peak was first reached.

    Stoppages are split at midnight, so each day's running count starts from zero and the days are independent.
    """
    deltas = (
        split_by_day(
            merge_intervals(to_stoppage_intervals(stoppages), [WELL]), timezone, "fecha"
        )
        .selectExpr(
            "fecha",
            "inline(array(struct(start AS at, 1 AS change), struct(end AS at, -1 AS change)))",
        )
        .groupBy("fecha", "at")
        .agg(F.sum("change").alias("change"))
    )
    first_peak_at = F.max_by("at", F.struct("stopped", -F.col("at")))
    return (
        with_running_totals(
            deltas,
            ["fecha"],
            F.col("at"),
            sums={"stopped": F.col("change")},
            width=HOUR,
        )
        .groupBy("fecha")
        .agg(
            F.max("stopped").alias("peak_wells"),
            F.timestamp_micros(first_peak_at).alias("peak_at"),
        )
    )
