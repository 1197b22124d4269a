"""Audits of how bronze readings are filtered, deduplicated and interpolated for silver."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumplake.functions.clock import SECOND, periods
from pumplake.functions.columns import delivered_name, named
from pumplake.operators.grid import GRID_STEP
from pumplake.operators.joins import interval_join
from pumplake.plans.attribution import RunPeriods
from pumplake.plans.silver import MIN_SERIES_ROWS, RunSeries
from pumplake.schema import RUN_KEY, TIME, WELL, sensor_columns
from pumplake.sources.scratch import materialize

# Drop reasons in the order the filters apply, followed by the outcome for readings that reach silver.
READING_OUTCOMES = ["undated", "outside_runs", "short_run", "off_grid", "kept"]


def count_readings_by_outcome(readings: DataFrame, runs: DataFrame) -> DataFrame:
    """Count each well's readings by outcome. A reading that falls in several runs gets its best outcome.

    Each reading joins to at most one disjoint interval covering all its runs, so no grouping by timestamp is needed.
    """
    reading_micros = F.unix_micros(TIME)
    interval_start = F.col("_from")
    interval_end = F.col("_until")
    outcome = (
        F.when(reading_micros.isNull(), "undated")
        .when(interval_start.isNull(), "outside_runs")
        .when(F.array_size("_phases") == 0, "short_run")
        .when(
            ~F.array_contains("_phases", F.pmod(reading_micros, F.lit(GRID_STEP))),
            "off_grid",
        )
        .otherwise("kept")
    )
    return (
        interval_join(
            readings.select(WELL, TIME),
            _split_run_intervals(readings, runs),
            [WELL],
            reading_micros,
            interval_start,
            interval_end,
            how="left",
        )
        .select(WELL, outcome.alias("fate"))
        .groupBy(WELL)
        .agg(
            F.count("*").alias("total_rows"),
            *[
                F.count_if(F.col("fate") == name).alias(name)
                for name in READING_OUTCOMES
            ],
        )
    )


def _split_run_intervals(readings: DataFrame, runs: DataFrame) -> DataFrame:
    """Split the runs that have readings into disjoint intervals at every run start and end.

    ``_phases`` holds the offsets, relative to the epoch-aligned grid, of the run grids that cover each interval.
    """
    run_periods = RunPeriods.of(runs)
    run_spans_df = run_periods.with_spans(
        materialize(run_periods.spans(readings), "spans")
    ).periods.filter("_start <= _end")
    boundaries_df = run_spans_df.selectExpr(
        WELL, "explode(array(_start, _end + 1)) AS _from"
    ).distinct()
    intervals_df = boundaries_df.withColumn(
        "_until", F.lead("_from").over(Window.partitionBy(WELL).orderBy("_from")) - 1
    ).dropna()
    covered_df = interval_join(
        intervals_df,
        run_spans_df,
        [WELL],
        *map(F.col, ["_from", "_start", "_end"]),
        small=run_periods.is_small,
    )
    phase = F.expr(
        f"if(_span_rows >= {MIN_SERIES_ROWS}, pmod(_span_first, {GRID_STEP}), null)"
    )
    return materialize(
        covered_df.groupBy(WELL, "_from", "_until").agg(
            F.collect_set(phase).alias("_phases")
        ),
        "stretches",
    )


def find_duplicate_timestamps(readings: DataFrame) -> DataFrame:
    """Return each well's duplicate timestamps with the number of distinct rows and the conflicting sensors.

    Duplicates are detected from well and timestamp alone, so sensor values are shuffled only for the matching rows.
    """
    sensors = sensor_columns(readings)
    duplicate_keys_df = (
        readings.filter(F.col(TIME).isNotNull())
        .groupBy(WELL, TIME)
        .count()
        .filter("count > 1")
        .select(WELL, TIME)
    )
    conflicts = [
        F.when(F.min(named(name)) != F.max(named(name)), delivered_name(name))
        for name in sensors
    ]
    return (
        readings.join(
            materialize(duplicate_keys_df, "repeated-instants"),
            [WELL, TIME],
            "left_semi",
        )
        .groupBy(WELL, TIME, *map(named, sensors))
        .agg(F.count("*").alias("_copies"))
        .groupBy(WELL, TIME)
        .agg(
            F.sum("_copies").alias("row_count"),
            F.count("*").alias("variants"),
            F.concat_ws(",", *conflicts).alias("conflicting_sensors"),
        )
    )


def compare_grid_phases(
    readings: DataFrame, runs: DataFrame, step: int = GRID_STEP
) -> DataFrame:
    """Compare each run's grid phase in seconds, set by its first reading, with the phase that keeps most timestamps."""
    phase = F.pmod(periods(F.unix_micros(TIME), SECOND), F.lit(step // SECOND)).cast(
        "int"
    )
    return (
        RunPeriods.of(runs)
        .assign(readings.select(WELL, TIME).distinct())
        .groupBy(*RUN_KEY, phase.alias("phase"))
        .agg(F.count("*").alias("hits"), F.min(TIME).alias("first_ts"))
        .groupBy(*RUN_KEY)
        .agg(
            F.sum("hits").alias("instants"),
            F.min_by("phase", "first_ts").alias("grid_phase"),
            F.min_by("hits", "first_ts").alias("on_grid"),
            F.max_by("phase", F.struct("hits", -F.col("phase"))).alias("best_phase"),
            F.max("hits").alias("on_best"),
        )
        .withColumn(
            "best_phase", F.expr("if(on_grid = on_best, grid_phase, best_phase)")
        )
    )


def compute_measured_coverage(readings: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the measured, interpolated and missing silver values per run and sensor."""
    counts_df = RunSeries(readings, RunPeriods.of(runs)).grid().fill_counts()
    return counts_df.selectExpr(
        *RUN_KEY,
        "sensor",
        "total_rows",
        "measured",
        "interpolated",
        "total_rows - measured - interpolated AS missing",
        "longest_fill",
        "measured / total_rows AS measured_share",
    )
