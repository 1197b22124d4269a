"""Well diagnostics that join sensor readings with stoppages and pump changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumplake.analytics.downtime import to_stoppage_intervals
from pumplake.analytics.timeseries import aggregate_covered_days
from pumplake.functions.clock import (
    DAY,
    MINUTE,
    SECOND,
    elapsed_micros,
    local_day,
    periods,
)
from pumplake.functions.columns import finite, is_unplanned, named
from pumplake.operators.intervals import trim_overlaps
from pumplake.operators.joins import fits_broadcast, interval_join, explode_to_fact_days
from pumplake.operators.reshape import aggregate_sensors
from pumplake.operators.rolling import stats_before
from pumplake.operators.running import totals_as_of
from pumplake.operators.series import find_gaps, find_streaks
from pumplake.plans.attribution import RunPeriods
from pumplake.plans.gold import document_id
from pumplake.schema import (
    FIELD_ZONE,
    IDLE_CURRENT,
    RUN_END,
    RUN_KEY,
    RUN_START,
    STOP_END,
    STOP_START,
    TIME,
    WELL,
    sensor_columns,
)
from pumplake.sources.scratch import materialize

# A gap between consecutive readings longer than this counts as a telemetry outage.
MIN_OUTAGE_MICROS = 30 * MINUTE


def flag_stopped_readings(readings: DataFrame, stoppages: DataFrame) -> DataFrame:
    """Add a ``stopped`` flag and ``stopped_since``, the start of the earliest stoppage report covering the reading.

    Overlaps with earlier reports are trimmed before the join, so each reading matches at most one report.
    """
    reports = to_stoppage_intervals(stoppages, F.col(STOP_START).alias("stopped_since"))
    can_broadcast = fits_broadcast(reports, [WELL])
    closed_intervals = reports.withColumn("end", F.expr("end - 1"))
    trimmed = trim_overlaps(closed_intervals, [WELL], can_broadcast).withColumnsRenamed(
        {"start": "_start", "end": "_end"}
    )
    ts = F.unix_micros(TIME)
    start = F.col("_start")
    end = F.col("_end")
    if not can_broadcast:
        # The day-bucketed join scans both sides twice, so materialize them to avoid recomputation.
        readings = materialize(readings, "unflagged", compression="zstd")
        report_days = explode_to_fact_days(
            materialize(trimmed, "trimmed-reports"), readings, [WELL], ts, start, end
        )
        reading_days = readings.select(WELL, periods(ts, DAY).alias("_day")).distinct()
        trimmed = materialize(
            report_days.join(reading_days, [WELL, "_day"]), "report-days"
        )
    joined = interval_join(
        readings, trimmed, [WELL], ts, start, end, how="left", small=can_broadcast
    )
    return joined.select(
        *map(named, readings.columns),
        start.isNotNull().alias("stopped"),
        "stopped_since",
    )


def find_telemetry_outages(
    readings: DataFrame,
    runs: DataFrame,
    stoppages: DataFrame,
    threshold_micros: int = MIN_OUTAGE_MICROS,
) -> DataFrame:
    """Find gaps longer than ``threshold_micros`` within each run, flagging those that overlap a reported stoppage."""
    gaps = find_gaps(
        RunPeriods.of(runs).assign(readings.select(WELL, TIME)),
        RUN_KEY,
        TIME,
        threshold_micros,
    )
    with_stop_end = totals_as_of(
        materialize(gaps, "gaps"),
        to_stoppage_intervals(stoppages),
        [WELL],
        F.unix_micros("gap_end") - 1,
        F.col("start"),
        maxima={"stopped_until": F.col("end")},
    )
    return with_stop_end.select(
        *gaps.columns,
        periods(elapsed_micros("gap_start", "gap_end"), SECOND).alias("gap_seconds"),
        (F.col("stopped_until") > F.unix_micros("gap_start"))
        .eqNullSafe(True)
        .alias("during_stoppage"),
    )


def find_unreported_stops(
    readings: DataFrame, stoppages: DataFrame, min_duration_micros: int = 30 * MINUTE
) -> DataFrame:
    """Find idle periods of at least ``min_duration_micros`` that no stoppage report overlaps or touches.

    A pump is idle while its current is below ``IDLE_CURRENT``.
    """
    pump_states = readings.select(
        WELL,
        TIME,
        (finite("corriente") >= IDLE_CURRENT).cast("double").alias("turning"),
    )
    idle_periods = (
        find_streaks(
            pump_states,
            [WELL],
            TIME,
            ["turning"],
            min_points=1,
            max_gap=MIN_OUTAGE_MICROS,
        )
        .filter(
            (F.col("valor") == 0)
            & (elapsed_micros("first_ts", "last_ts") >= min_duration_micros)
        )
        .select(WELL, "first_ts", "last_ts", "points")
    )
    with_stop_end = totals_as_of(
        materialize(idle_periods, "idle-spells"),
        stoppages.filter(F.col(STOP_START) <= F.col(STOP_END)),
        [WELL],
        F.unix_micros("last_ts"),
        F.unix_micros(STOP_START),
        maxima={"stopped_until": F.col(STOP_END)},
    )
    return with_stop_end.filter(
        "stopped_until IS NULL OR stopped_until < first_ts"
    ).drop("stopped_until")


def summarize_pre_stop_readings(
    readings: DataFrame, stoppages: DataFrame, lookback_micros: int = DAY
) -> DataFrame:
    """Return each sensor's mean and last finite value in the ``lookback_micros`` before each stoppage."""
    stop_times = stoppages.select(WELL, F.col(STOP_START).alias(TIME))
    stats = stats_before(
        readings, stop_times, [WELL], TIME, sensor_columns(readings), lookback_micros
    )
    return stats.withColumnRenamed(TIME, STOP_START)


def find_pump_changes(runs: DataFrame) -> DataFrame:
    """Return each pump replacement, with the new pump's ``installed_at`` and the previous pump's ``removed_at``."""
    installations = (
        runs.select(WELL, F.col(RUN_START).alias("installed_at")).dropna().distinct()
    )
    # A run precedes an installation if it started strictly earlier and had ended by then.
    precedes_from = F.greatest(F.unix_micros(RUN_END), F.unix_micros(RUN_START) + 1)
    completed_runs = runs.dropna(subset=[RUN_START, RUN_END])
    installed_at = F.unix_micros("installed_at")
    maxima = {"removed_at": F.col(RUN_END)}
    return totals_as_of(
        installations,
        completed_runs,
        [WELL],
        installed_at,
        precedes_from,
        maxima=maxima,
    ).dropna()


def compare_medians_around_pump_changes(
    readings: DataFrame, runs: DataFrame, window_micros: int = DAY
) -> DataFrame:
    """Compare each sensor's median over the old pump's last and the new pump's first ``window_micros``."""
    windows = find_pump_changes(runs).selectExpr(
        "*",
        f"""inline(array(
            struct('before' AS _side, unix_micros(removed_at) - {window_micros} AS _from),
            struct('after' AS _side, unix_micros(installed_at) AS _from)))""",
    )
    start = F.col("_from")
    end = F.col("_from") + window_micros - 1
    window_readings = interval_join(
        readings,
        materialize(windows, "pump-changes"),
        [WELL],
        F.unix_micros(TIME),
        start,
        end,
    )
    medians = aggregate_sensors(
        window_readings,
        [WELL, "installed_at", "removed_at", "_side"],
        sensor_columns(readings),
        points="count({finite})",
        median="median({finite})",
    )
    pivot_exprs = [
        F.expr(f"max(if(_side = '{side}', {metric}, null)) AS {metric}_{side}")
        for side in ("before", "after")
        for metric in ("points", "median")
    ]
    pivoted = medians.groupBy(WELL, "installed_at", "sensor", "removed_at").agg(
        *pivot_exprs
    )
    return pivoted.filter("points_before > 0 AND points_after > 0")


def get_stoppage_context_documents(
    silver_readings: DataFrame, silver_stoppages: DataFrame, timezone: str = FIELD_ZONE
) -> DataFrame:
    """Return the documents for each unplanned stoppage's day and the day before, with total and null line counts.

    Line counts are derived from the source silver rows, so no document text is built or read.
    """
    documents = (
        aggregate_covered_days(silver_readings, timezone)
        .groupBy(*RUN_KEY, "fecha")
        .agg(
            F.sum("day_rows").alias("line_count"),
            F.expr("sum(day_rows - day_valid) AS null_lines"),
        )
    )
    return (
        silver_stoppages.filter(is_unplanned("tipo_evento"))
        .select(*RUN_KEY, STOP_START)
        .distinct()
        .withColumn("days_before", F.explode(F.lit([0, 1])))
        .withColumn("fecha", F.date_sub(local_day(STOP_START, timezone), "days_before"))
        .join(documents, [*RUN_KEY, "fecha"])
        .withColumn("document_id", document_id(F.col("fecha")))
        .select(
            *RUN_KEY,
            STOP_START,
            "document_id",
            "days_before",
            "line_count",
            "null_lines",
        )
    )
