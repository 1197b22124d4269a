"""Streaming jobs that update the bronze and silver layers between the daily batch jobs."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pumplake.functions.clock import DAY
from pumplake.functions.columns import named
from pumplake.operators.grid import GRID_STEP, Grid, compute_series_spans
from pumplake.operators.joins import with_join_hint, null_safe_join
from pumplake.operators.pruning import key_filter, in_time_ranges, stretches
from pumplake.operators.spreading import in_ranges, spread
from pumplake.plans import bronze
from pumplake.plans.attribution import RunPeriods
from pumplake.plans.silver import MIN_SERIES_ROWS, RunSeries
from pumplake.schema import (
    FIELD_NAME,
    LEDGER,
    RUN_KEY,
    SILVER_READINGS,
    TIME,
    WELL,
    sensor_columns,
)
from pumplake.session import small_splits
from pumplake.sources.deliveries import FILE_FAMILIES, with_empty_files
from pumplake.sources.lake import Lake
from pumplake.sources.scratch import materialize
from pumplake.sources.table import Table, cluster_by_day
from pumplake.streaming.batches import (
    BATCH_COLUMN,
    for_each_batch,
    write_batch_log,
    compact_if_due,
)

# Per-run state: the reading count, the first and last timestamps, and each sensor's last non-null time on the grid.
# An extra final element of ``last_known`` holds the last grid timestamp that had multiple rows.
_PROGRESS_SCHEMA = f"""pozo string, numero_equipo long, n_pairs long, first_at long, last_at long, last_known array<long>,
    {BATCH_COLUMN} long"""

# How far before and after a run's late readings to search for patch boundaries. This never affects the results.
PATCH_REACH = DAY

_KEEPS_GRID_SQL = f"n_pairs >= {MIN_SERIES_ROWS} AND new_first >= first_at"

# A run's *tail* starts at its last grid point, or at the last non-null value of a sensor that has resumed reporting.
_TAIL_START_SQL = f"""
    least(last_at - {GRID_STEP} + 1, array_min(zip_with(last_known, new_known, (old, new) -> nvl2(new, old, null))))"""

# A tail with duplicate timestamps cannot be extended: the order of those rows is lost once values are interpolated.
_CAN_EXTEND_SQL = f"""n_pairs >= {MIN_SERIES_ROWS} AND new_first > last_at
    AND coalesce(element_at(last_known, -1) < {_TAIL_START_SQL}, true)"""


def ingest_files(
    lake: Lake,
    deliveries_df: DataFrame,
    field: str = FIELD_NAME,
    drop_folder: str | None = None,
) -> DataStreamWriter:
    """Load the first valid delivery of each new file name into bronze, recording every outcome in the load log.

    If the source ``drop_folder`` is given, its zero-byte files are logged too.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        compact_if_due(
            batch_id,
            *map(
                lake.bronze,
                [LEDGER, bronze.LOAD_LOG, *(family.table for family in FILE_FAMILIES)],
            ),
        )
        staged = bronze.stage_first_sound(
            lake,
            with_empty_files(batch_df, drop_folder) if drop_folder else batch_df,
            field,
        )
        bronze.write_rows(lake, staged)
        bronze.record(lake, staged)

    return for_each_batch(lake, "file-ingest", deliveries_df, process_batch)


def get_distinct_readings_table(lake: Lake) -> Table:
    return lake.silver("lecturas_distintas", cluster_by_day(TIME))


def deduplicate(lake: Lake, readings: DataFrame) -> DataStreamWriter:
    """Deduplicate readings, however late the duplicates arrive. Rows with a null timestamp are quarantined.

    A state store would have to hold every reading ever seen. The target table already does, so each batch is checked
    against it, scanning only the hours present in the batch. A single range partitioning by time colocates new and
    stored duplicates and also clusters the output files.
    """
    table = get_distinct_readings_table(lake)
    dedup_cols = [named(name) for name in [WELL, TIME, *sensor_columns(readings)]]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        compact_if_due(batch_id, table)
        write_batch_log(
            lake,
            "deduplicate",
            "quarantine",
            batch_df.filter(F.col(TIME).isNull()),
            batch_id,
        )
        valid_df = materialize(
            batch_df.filter(F.col(TIME).isNotNull()).select(*dedup_cols),
            "readings",
            lake.spark,
        )
        combined_df = valid_df.withColumn("_is_new", F.lit(True))
        if table.exists():
            combined_df = combined_df.union(
                table.read()
                .filter(key_filter(valid_df.select(TIME)))
                .select(*dedup_cols, F.lit(False))
            )
        grouped = in_ranges(combined_df, combined_df.count(), TIME, WELL).groupBy(
            *dedup_cols
        )
        new_df = (
            grouped.agg(F.bool_and("_is_new").alias("_is_new"))
            .filter("_is_new")
            .drop("_is_new")
        )
        with small_splits(lake.spark):
            table.append(
                new_df.sortWithinPartitions(F.expr(table.cluster_by)), arranged=True
            )
        table.publish()

    return for_each_batch(lake, "deduplicate", readings, process_batch)


def refresh_silver(
    lake: Lake, readings: DataFrame, runs: DataFrame
) -> DataStreamWriter:
    """Incrementally update the silver readings of a refreshable lake so that they match a full rebuild.

    In-order readings extend their run from its last non-null values. Late readings are patched in between the
    surrounding non-null values. A run is rebuilt from all received readings only if its first timestamp changes, which
    can shift the grid, or if those values lie beyond ``PATCH_REACH``. Runs without new readings are unchanged.
    """
    table = lake.silver(SILVER_READINGS)
    periods = RunPeriods.of(runs)
    sensors = sensor_columns(readings)
    progress_table = lake.silver("run_progress", WELL).create(_PROGRESS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        compact_if_due(batch_id, table, progress_table)
        log_df = write_batch_log(
            lake,
            "silver-refresh",
            "received",
            batch_df.sortWithinPartitions(WELL),
            batch_id,
        )
        run_readings_df = periods.pair(
            log_df.filter(F.col(BATCH_COLUMN) == batch_id)
        ).select(*RUN_KEY, TIME, *map(named, sensors))
        batch_stats_df = materialize(
            run_readings_df.groupBy(*RUN_KEY).agg(*_summary_aggregates(sensors)),
            "touched-runs",
        )
        affected_runs_df = null_safe_join(
            batch_stats_df,
            progress_table.read_matching(batch_stats_df.select(*RUN_KEY)),
            RUN_KEY,
            "left",
        )
        # Progress is written last, so a run that already has this batch ID has been fully processed.
        affected_runs_df = materialize(
            affected_runs_df.filter(~F.col(BATCH_COLUMN).eqNullSafe(batch_id)),
            "touched-runs",
        )
        can_extend, keeps_grid = (
            F.expr(predicate).eqNullSafe(True)
            for predicate in (_CAN_EXTEND_SQL, _KEEPS_GRID_SQL)
        )
        extend_runs_df = affected_runs_df.filter(can_extend)
        patch_runs_df = affected_runs_df.filter(keeps_grid & ~can_extend)

        segments = []
        rebuild_keys_df = affected_runs_df.filter(~can_extend).select(*RUN_KEY)
        written_df = run_readings_df.limit(0)
        if not extend_runs_df.isEmpty():
            segments.append(
                _get_tail_rows(table, extend_runs_df, run_readings_df, sensors)
            )
        if not patch_runs_df.isEmpty():
            segments.append(
                patch_df := _get_patch_rows(
                    log_df.drop(BATCH_COLUMN), periods, patch_runs_df, sensors
                )
            )
            rebuild_keys_df = materialize(
                null_safe_join(
                    rebuild_keys_df,
                    patch_df.select(*RUN_KEY).distinct(),
                    RUN_KEY,
                    "left_anti",
                ),
                "runs",
            )
        if not (table.exists() and rebuild_keys_df.isEmpty()):
            series = RunSeries(
                log_df.filter(key_filter(rebuild_keys_df)).drop(BATCH_COLUMN),
                periods.only(rebuild_keys_df),
            )
            written_df = materialize(
                series.grid().interpolated(clustered=True), "rebuilt"
            )
            table.replace(rebuild_keys_df, written_df, arranged=True)
        if segments:
            spans_df, interpolated_df = _interpolate_segments(
                reduce(DataFrame.union, segments), sensors
            )
            table.replace_spans(spans_df, RUN_KEY, TIME, interpolated_df)
            written_df = written_df.union(interpolated_df)
        table.publish()

        by_timestamp = spread(
            written_df.select(*RUN_KEY, TIME), written_df.count(), *RUN_KEY, TIME
        ).groupBy(*RUN_KEY, TIME)
        duplicates_df = by_timestamp.agg(F.count("*").alias("_repeated")).filter(
            "_repeated > 1"
        )
        points_df = written_df.unionByName(duplicates_df, allowMissingColumns=True)
        last_known_df = points_df.groupBy(*RUN_KEY).agg(
            _last_non_null_times([*sensors, "_repeated"]).alias("now_known")
        )
        new_progress_df = null_safe_join(
            affected_runs_df, last_known_df, RUN_KEY, "left"
        ).select(
            *RUN_KEY,
            F.expr("coalesce(n_pairs, 0) + new_pairs AS n_pairs"),
            F.expr("least(first_at, new_first) AS first_at"),
            F.expr("greatest(last_at, new_last) AS last_at"),
            F.when(
                keeps_grid,
                F.expr(
                    "zip_with(last_known, now_known, (one, other) -> greatest(one, other))"
                ),
            )
            .otherwise(F.col("now_known"))
            .alias("last_known"),
            F.lit(batch_id).cast("long").alias(BATCH_COLUMN),
        )
        progress_table.replace(affected_runs_df.select(*RUN_KEY), new_progress_df)

    values_df = readings.select(WELL, TIME, *map(named, sensor_columns(readings)))
    return for_each_batch(lake, "silver-refresh", values_df, process_batch)


def _last_non_null_times(sensors: Sequence[str]) -> Column:
    """Return an aggregate array of each sensor's last non-null timestamp, in epoch microseconds."""
    last_times = [
        F.max(F.when(named(sensor).isNotNull(), F.unix_micros(TIME)))
        for sensor in sensors
    ]
    return F.array(*last_times).cast("array<long>")


def _summary_aggregates(sensors: Sequence[str]) -> list[Column]:
    bounds = [
        F.min(F.unix_micros(TIME)).alias("new_first"),
        F.max(F.unix_micros(TIME)).alias("new_last"),
    ]
    return [
        *bounds,
        F.count("*").alias("new_pairs"),
        _last_non_null_times(sensors).alias("new_known"),
    ]


def _get_tail_rows(
    table: Table, runs: DataFrame, run_readings_df: DataFrame, sensors: Sequence[str]
) -> DataFrame:
    """Return the stored tail rows of ``runs``, unioned with their new readings from ``run_readings_df``."""
    bounds_df = runs.selectExpr(
        *RUN_KEY,
        f"{_TAIL_START_SQL} AS _start",
        "last_at AS _end",
        "last_known AS _known",
    )
    ts = F.unix_micros(TIME)
    start = F.col("_start")
    end = F.col("_end")
    lookup_df = with_join_hint(bounds_df)
    stored_df = null_safe_join(
        table.read().filter(
            in_time_ranges(F.col(TIME), stretches(bounds_df, start, end))
        ),
        lookup_df,
        RUN_KEY,
    )
    # Restore trailing nulls, which an earlier attempt at this batch may have interpolated.
    restored_cols = [
        F.when(ts <= F.col("_known")[index], named(name)).alias(name)
        for index, name in enumerate(sensors)
    ]
    tail_df = stored_df.filter(ts.between(start, end)).select(
        *RUN_KEY, TIME, *restored_cols
    )
    return materialize(
        tail_df.union(null_safe_join(run_readings_df, lookup_df, RUN_KEY, "left_semi")),
        "tail-rows",
    )


def _get_patch_rows(
    log_df: DataFrame, periods: RunPeriods, runs: DataFrame, sensors: Sequence[str]
) -> DataFrame:
    """Return each run's readings between the two anchor points that surround its new readings.

    Interpolation never crosses an anchor point: it is either the first or last reading of the run, or a grid point
    where every sensor is non-null or has no later value. A run is omitted if either anchor is beyond ``PATCH_REACH``.
    """
    state_df = runs.selectExpr(
        *RUN_KEY,
        "new_first AS _new_first",
        "new_last AS _new_last",
        "first_at AS _first",
        "greatest(last_at, new_last) AS _last",
        "zip_with(last_known, new_known, (old, new) -> greatest(old, new)) AS _known",
    )
    ts = F.unix_micros(TIME)
    first_ts = F.col("_first")
    last_ts = F.col("_last")
    search_range = F.col("_new_first") - PATCH_REACH, F.col("_new_last") + PATCH_REACH
    pruned_df = log_df.filter(
        key_filter(state_df)
        & in_time_ranges(F.col(TIME), stretches(state_df, *search_range))
    )
    columns = [*RUN_KEY, TIME, *map(named, sensors)]
    run_readings_df = null_safe_join(
        periods.only(runs).pair(pruned_df).select(*columns),
        with_join_hint(state_df),
        RUN_KEY,
    )
    candidates_df = materialize(
        run_readings_df.filter(ts.between(*search_range)), "nearby-rows"
    )

    no_gap_conditions = [
        named(name).isNotNull() | ~(ts <= F.col("_known")[i]).eqNullSafe(True)
        for i, name in enumerate(sensors)
    ]
    is_anchor = F.bool_and(
        reduce(and_, no_gap_conditions, (ts - first_ts) % GRID_STEP == 0)
    )
    points_df = candidates_df.groupBy(*RUN_KEY, TIME).agg(
        (
            F.bool_and(ts == first_ts)
            | is_anchor & F.bool_and(ts < F.col("_new_first"))
        ).alias("opens"),
        (
            F.bool_and(ts == last_ts) | is_anchor & F.bool_and(ts > F.col("_new_last"))
        ).alias("closes"),
    )
    bounds = [
        F.max(F.when(F.col("opens"), ts)).alias("_start"),
        F.min(F.when(F.col("closes"), ts)).alias("_end"),
    ]
    bounded_df = null_safe_join(
        candidates_df, points_df.groupBy(*RUN_KEY).agg(*bounds), RUN_KEY
    )
    return materialize(
        bounded_df.filter(ts.between(F.col("_start"), F.col("_end"))).select(*columns),
        "patch-rows",
    )


def _interpolate_segments(
    segments_df: DataFrame, sensors: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the spans and interpolated silver rows for one segment per run. Segments must start on a grid point."""
    spans_df = materialize(compute_series_spans(segments_df, RUN_KEY, TIME), "spans")
    grid = Grid(
        null_safe_join(segments_df, with_join_hint(spans_df), RUN_KEY),
        spans_df,
        RUN_KEY,
        TIME,
        sensors,
    )
    return spans_df, materialize(grid.interpolated(clustered=True), "revised")
