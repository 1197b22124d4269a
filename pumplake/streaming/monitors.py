"""Streaming jobs that maintain gold tables for control room monitoring."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pumplake.functions.clock import DAY, HOUR, MINUTE, to_epoch_micros, floor_timestamp
from pumplake.functions.columns import finite, is_finite
from pumplake.operators.intervals import count_within_intervals
from pumplake.operators.joins import lookup_join
from pumplake.operators.pruning import in_time_ranges, stretches, overlaps_time_ranges
from pumplake.operators.reshape import aggregate_sensors
from pumplake.operators.series import sessionize
from pumplake.plans.attribution import RunPeriods
from pumplake.schema import (
    IDLE_CURRENT,
    RUN_KEY,
    STOP_END,
    STOP_START,
    TIME,
    WELL,
    sensor_columns,
)
from pumplake.sources.lake import Lake
from pumplake.sources.scratch import materialize
from pumplake.sources.table import Table, cluster_by_day
from pumplake.streaming.batches import (
    BATCH_COLUMN,
    upsert_totals,
    for_each_batch,
    write_batch_log,
    compact_if_due,
)

_ALERTS_SCHEMA = "pozo string, first_ts timestamp_ltz, last_ts timestamp_ltz, instants long, peak_temperatura double"


def hourly_stats(lake: Lake) -> Table:
    return lake.gold("hourly_sensor_stats", cluster_by_day("hour_start"))


def latest_values(lake: Lake) -> Table:
    return lake.gold("latest_sensor_values", WELL)


def run_coverage(lake: Lake) -> Table:
    return lake.gold("live_run_coverage", WELL)


def overheat_alerts(lake: Lake) -> Table:
    return lake.gold("overheat_alerts", WELL)


def stoppage_evidence(lake: Lake) -> Table:
    return lake.gold("stoppage_evidence", cluster_by_day(STOP_START))


def track_hourly_stats(lake: Lake, readings: DataFrame) -> DataStreamWriter:
    """Maintain statistics of the finite values per well, UTC hour and sensor.

    Late data can update any hour, so the table itself holds the state: each batch is upserted into the affected days.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments_df = aggregate_sensors(
            batch_df.withColumn("hour_start", floor_timestamp(TIME, HOUR)),
            [WELL, "hour_start"],
            sensor_columns(readings),
            value_count="count({finite})",
            value_sum="sum({finite})",
            min_value="min({finite})",
            max_value="max({finite})",
        )
        upsert_totals(
            hourly_stats(lake),
            increments_df.filter("value_count > 0"),
            batch_id,
            key=["hour_start", WELL, "sensor"],
            sums=["value_count", "value_sum"],
            extremes=[
                F.min("min_value").alias("min_value"),
                F.max("max_value").alias("max_value"),
            ],
            derived={"mean_value": F.expr("value_sum / value_count")},
        )

    return for_each_batch(
        lake, "hourly-stats", readings.filter(F.col(TIME).isNotNull()), process_batch
    )


def track_latest_values(lake: Lake, readings: DataFrame) -> DataStreamWriter:
    """Maintain the latest finite value per well and sensor. A late, older reading never overwrites a newer one.

    The streaming state holds one row per well, and only the wells present in a batch are written.
    """
    table = latest_values(lake)
    latest_sql = f"max(if({{finite}} IS NULL, null, struct({TIME} AS latest_ts, double({{value}}) AS latest_value)))"
    aggregated_df = aggregate_sensors(
        readings.filter(F.col(TIME).isNotNull()),
        [WELL],
        sensor_columns(readings),
        last=latest_sql,
    )

    def get_latest_records(df: DataFrame) -> DataFrame:
        latest_df = df.groupBy(WELL, "sensor").agg(
            F.max(F.struct("latest_ts", "latest_value")).alias("last")
        )
        return latest_df.select(WELL, "sensor", "last.*")

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        compact_if_due(batch_id, table)
        table.merge(
            materialize(updates_df, "latest-values", lake.spark),
            [WELL, "sensor"],
            get_latest_records,
        )
        table.publish()

    non_null_df = aggregated_df.filter("last IS NOT NULL").select(
        WELL, "sensor", "last.*"
    )
    return for_each_batch(
        lake, "latest-values", non_null_df, process_batch, mode="update"
    )


def read_latest_values(
    lake: Lake, as_of: datetime, stale_after: int = 7 * DAY
) -> DataFrame:
    """Return the latest values with a ``stale`` flag, computed at read time because missing data triggers no batch."""
    is_stale = F.unix_micros("latest_ts") < to_epoch_micros(as_of) - stale_after
    return latest_values(lake).read().withColumn("stale", is_stale)


def track_run_coverage(
    lake: Lake, readings: DataFrame, runs: DataFrame
) -> DataStreamWriter:
    """Maintain the total and non-null counts of raw readings per run and sensor."""
    periods = RunPeriods.of(runs)
    count_exprs = {"total_rows": "count(*)", "valid_rows": "count({value})"}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments_df = aggregate_sensors(
            periods.assign(batch_df), RUN_KEY, sensor_columns(readings), **count_exprs
        )
        derived_cols = {"valid_share": F.expr("valid_rows / total_rows")}
        upsert_totals(
            run_coverage(lake),
            increments_df,
            batch_id,
            [*RUN_KEY, "sensor"],
            list(count_exprs),
            derived=derived_cols,
        )

    return for_each_batch(lake, "run-coverage", readings, process_batch)


def track_overheating(
    lake: Lake,
    readings: DataFrame,
    limit: float = 130.0,
    silence: int = 30 * MINUTE,
    min_instants: int = 3,
) -> DataStreamWriter:
    """Maintain one alert per episode of motor temperatures above ``limit``.

    Readings above the limit are rare, so all are stored. Each batch re-sessionizes those near its own timestamps, so a
    late reading that connects two episodes merges their alerts. The rest of a well's history is not read.
    """
    table = overheat_alerts(lake)
    overheat_table = lake.silver("hot_instants", cluster_by_day(TIME))
    is_overheating = (
        F.col(TIME).isNotNull()
        & (F.col("temperatura") > limit)
        & is_finite("temperatura")
    )
    # An episode too short to raise an alert lies entirely within this margin of any reading that extends it.
    margin = min_instants * silence
    ts = F.unix_micros(TIME)
    start = F.col("_start")
    end = F.col("_end")

    def get_max_temperatures(df: DataFrame) -> DataFrame:
        return df.groupBy(WELL, TIME).agg(F.max("temperatura").alias("temperatura"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        compact_if_due(batch_id, table, overheat_table)
        incoming_df = materialize(
            get_max_temperatures(batch_df), "hot-instants", lake.spark
        )
        overheat_table.merge(incoming_df, [TIME, WELL], get_max_temperatures)
        spans_df = incoming_df.groupBy(WELL).agg(
            (F.min(ts) - margin).alias("_start"), (F.max(ts) + margin).alias("_end")
        )
        first_ts = F.unix_micros("first_ts")
        last_ts = F.unix_micros("last_ts")
        stale_alerts_df = (
            table.create(_ALERTS_SCHEMA)
            .read()
            .join(spans_df, WELL)
            .filter((first_ts <= end) & (last_ts >= start))
        )
        spans_by_well = spans_df.union(
            stale_alerts_df.select(WELL, first_ts, last_ts)
        ).groupBy(WELL)
        spans_df = materialize(
            spans_by_well.agg(F.min(start).alias("_start"), F.max(end).alias("_end")),
            "hot-spans",
        )

        pruned_df = overheat_table.read().filter(
            in_time_ranges(F.col(TIME), stretches(spans_df, start, end))
        )
        joined_df = lookup_join(
            pruned_df.withColumn("_day", F.expr(cluster_by_day(TIME))),
            spans_df,
            [WELL],
            "_day",
        )
        in_span_df = joined_df.filter(ts.between(start, end)).withColumnRenamed(
            "temperatura", "peak"
        )
        episodes_df = sessionize(in_span_df, [WELL], TIME, "peak", silence).filter(
            F.col("points") >= min_instants
        )
        alerts_df = episodes_df.withColumnsRenamed(
            {"points": "instants", "peak": "peak_temperatura"}
        )
        table.replace(stale_alerts_df.select("first_ts", WELL), alerts_df)
        table.publish()

    return for_each_batch(
        lake,
        "overheating",
        readings.filter(is_overheating).select(WELL, TIME, "temperatura"),
        process_batch,
    )


def track_stoppage_evidence(
    lake: Lake, readings: DataFrame, stoppages: DataFrame
) -> DataStreamWriter:
    """Count the readings during each reported stoppage, and how many show an idle or a running pump.

    Either stream may arrive first, so both are stored in a log. Each batch adds only the new matches: new readings
    joined to existing reports, and new reports joined to all readings. Both lookups are pruned by time range, so the
    rest of the log is skipped.
    """
    current = F.col("current")
    count_conditions = {
        "reading_count": F.lit(True),
        "idle_readings": current < IDLE_CURRENT,
        "running_readings": current >= IDLE_CURRENT,
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        log_df = write_batch_log(
            lake, "stoppage-evidence", "arrivals", batch_df, batch_id
        )
        is_new = F.col(BATCH_COLUMN) == batch_id
        ts = F.col("at")
        start = F.col("start")
        end = F.col("end")
        batch_ranges = stretches(
            log_df.filter(is_new), F.coalesce(ts, start), F.coalesce(ts, start)
        )
        grouped_reports = log_df.filter(
            overlaps_time_ranges(start, end, batch_ranges)
        ).groupBy(WELL, "start", "end")
        unique_reports_df = materialize(
            grouped_reports.agg(F.min(BATCH_COLUMN).alias(BATCH_COLUMN)), "reports"
        )
        candidates_df = log_df.filter(
            overlaps_time_ranges(
                ts, ts, stretches(unique_reports_df.filter(is_new), start, end)
            )
        )
        old_report_counts_df = count_within_intervals(
            unique_reports_df.filter(~is_new),
            log_df.filter(is_new & ts.isNotNull()),
            [WELL],
            ts,
            **count_conditions,
        )
        new_report_counts_df = count_within_intervals(
            unique_reports_df.filter(is_new),
            candidates_df,
            [WELL],
            ts,
            **count_conditions,
        )
        timestamp_cols = {
            STOP_START: F.timestamp_micros("start"),
            STOP_END: F.timestamp_micros("end"),
        }
        matched_df = old_report_counts_df.union(new_report_counts_df).filter(
            "reading_count > 0"
        )
        increments_df = matched_df.withColumns(timestamp_cols).select(
            WELL, *timestamp_cols, *count_conditions
        )
        upsert_totals(
            stoppage_evidence(lake),
            increments_df,
            batch_id,
            [*timestamp_cols, WELL],
            list(count_conditions),
        )

    readings_df = readings.select(
        WELL, F.unix_micros(TIME).alias("at"), finite("corriente").alias("current")
    )
    reports_df = stoppages.select(
        WELL,
        F.unix_micros(STOP_START).alias("start"),
        F.unix_micros(STOP_END).alias("end"),
    )
    events_df = readings_df.filter("at IS NOT NULL").unionByName(
        reports_df.filter("start < end"), allowMissingColumns=True
    )
    return for_each_batch(lake, "stoppage-evidence", events_df, process_batch)
