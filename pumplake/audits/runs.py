"""Audits for invalid or overlapping run intervals and for stoppages that match no run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumplake.functions.clock import SECOND, interval_end_micros, periods
from pumplake.operators.reshape import repeat_rows
from pumplake.operators.running import with_running_totals, totals_as_of
from pumplake.schema import RUN_END, RUN_KEY, RUN_START, STOP_END, STOP_START, WELL
from pumplake.sources.scratch import materialize


def audit_run_intervals(runs: DataFrame) -> DataFrame:
    """Return each run record's ``state`` and, for valid runs, the overlap count and preceding idle time.

    Overlaps are counted without enumerating pairs: the number of other runs that start before this run's end,
    minus the number that have ended by its start.
    """
    start, end = F.col("start"), F.col("end")
    state = (
        F.when(start.isNull(), "undated")
        .when(end < start, "reversed")
        .otherwise("valid")
    )
    intervals_df = runs.select(
        *RUN_KEY,
        RUN_START,
        RUN_END,
        F.unix_micros(RUN_START).alias("start"),
        interval_end_micros(RUN_END).alias("end")
    ).withColumn("state", state)
    valid_df = intervals_df.filter("state = 'valid'")

    events_df = valid_df.selectExpr(
        WELL,
        """inline(array(
            struct(start AS at, int(start < end) AS opening, 0 AS closing, end AS reach),
            struct(end AS at, 0 AS opening, int(start < end) AS closing, bigint(null) AS reach)))""",
    )
    event_counts_df = events_df.groupBy(WELL, "at").agg(
        F.sum("opening").alias("opening"),
        F.sum("closing").alias("closing"),
        F.max("reach").alias("reach"),
    )
    running_sums = {"opened": F.col("opening"), "closed": F.col("closing")}
    totals_df = materialize(
        with_running_totals(
            event_counts_df,
            [WELL],
            F.col("at"),
            sums=running_sums,
            maxima={"reached": F.col("reach")},
            inclusive=False,
        ),
        "runs",
    )

    overlap_count = F.expr("if(start < end, opened - finished - 1, 0)")
    idle_seconds = F.when(F.col("reached") >= start, 0).otherwise(
        periods(start - F.col("reached"), SECOND)
    )
    output_columns = [*RUN_KEY, RUN_START, RUN_END, "state"]
    return (
        valid_df.join(
            totals_df.selectExpr(
                WELL, "at AS start", "closed + closing AS finished", "reached"
            ),
            [WELL, "start"],
        )
        .join(totals_df.selectExpr(WELL, "at AS end", "opened"), [WELL, "end"])
        .select(
            *output_columns,
            overlap_count.alias("overlap_count"),
            idle_seconds.alias("idle_seconds")
        )
        .unionByName(
            intervals_df.filter("state != 'valid'").select(*output_columns),
            allowMissingColumns=True,
        )
    )


def find_unassigned_stoppages(stoppages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the stoppages that no run contains, each with a ``reason``.

    Containment needs only one as-of lookup per stoppage: the latest end among the runs started by the stoppage's start.
    """
    stoppages_df = stoppages.select(
        WELL, "categoria_principal", "categoria_secundaria", STOP_START, STOP_END
    )
    stop_start = F.unix_micros(STOP_START)
    max_run_end = F.col("reach")
    reason = (
        F.when(F.col("has_runs").isNull(), "no_runs")
        .when(max_run_end.isNull() | (max_run_end < stop_start), "outside_runs")
        .when(F.col(STOP_END).isNull(), "unfinished")
        .otherwise("outlasts_run")
    )
    deduplicated_df = (
        stoppages_df.filter(stop_start.isNotNull())
        .groupBy(*stoppages_df.columns)
        .agg(F.count("*").alias("copies"))
    )
    unmatched_df = (
        totals_as_of(
            deduplicated_df,
            runs,
            [WELL],
            stop_start,
            F.unix_micros(RUN_START),
            maxima={"reach": interval_end_micros(RUN_END)},
        )
        .filter(max_run_end.isNull() | (max_run_end < interval_end_micros(STOP_END)))
        .join(runs.select(WELL, F.lit(True).alias("has_runs")).distinct(), WELL, "left")
    )
    return (
        repeat_rows(unmatched_df, "copies", "copy")
        .select(*stoppages_df.columns, reason.alias("reason"))
        .union(
            stoppages_df.filter(stop_start.isNull()).withColumn(
                "reason", F.lit("no_start")
            )
        )
    )
