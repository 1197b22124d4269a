"""Silver job: readings and stoppages per pump run, plus run and well summaries."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumplake.functions.clock import to_epoch_micros, interval_end_micros
from pumplake.functions.columns import named
from pumplake.operators.grid import GRID_STEP, Grid
from pumplake.operators.reshape import sensor_names
from pumplake.plans.attribution import RunPeriods
from pumplake.schema import (
    READINGS,
    RUN_COLUMNS,
    RUN_END,
    RUN_KEY,
    RUN_NUMBER,
    RUN_START,
    RUNS,
    SILVER_CATALOG,
    SILVER_READINGS,
    SILVER_RUNS,
    SILVER_STOPPAGES,
    SILVER_WELLS,
    STOP_END,
    STOP_START,
    STOPPAGES,
    TIME,
    WELL,
    sensor_columns,
)
from pumplake.session import run_concurrently
from pumplake.sources.lake import Lake
from pumplake.sources.scratch import materialize

# Minimum number of matched readings for a run to form a time series.
MIN_SERIES_ROWS = 2


class RunSeries:
    """Runs with enough readings to form a time series, computed once from the well and timestamp columns only."""

    def __init__(self, readings: DataFrame, periods: RunPeriods, step: int = GRID_STEP):
        periods = periods.for_readings(readings)
        self._readings = readings
        self._periods = periods
        self._step = step
        self._spans = materialize(
            periods.spans(readings, step).filter(
                F.col("_span_rows") >= MIN_SERIES_ROWS
            ),
            "spans",
        )

    def grid(self, sensors: Sequence[str] | None = None) -> Grid:
        """Build the time grid for every series. ``sensors`` defaults to the readings' sensors, never run attributes."""
        sensors = sensor_columns(self._readings) if sensors is None else sensors
        run_readings = self._periods.with_spans(self._spans).pair(
            self._readings.select(WELL, TIME, *map(named, sensors))
        )
        return Grid(run_readings, self._spans, RUN_KEY, TIME, sensors, self._step)

    def catalog(self) -> DataFrame:
        """Return one row per series and sensor in the readings table, including sensors with no values."""
        return self._spans.select(
            *RUN_KEY,
            F.explode(sensor_names(sensor_columns(self._readings))).alias("sensor")
        )


def interpolate_readings(
    readings: DataFrame,
    runs: DataFrame,
    sensors: Sequence[str] | None = None,
    step: int = GRID_STEP,
    by_well: bool = False,
) -> DataFrame:
    """Resample each run's readings to a regular grid anchored at its first reading, and interpolate gaps.

    If ``by_well`` is true, the output is laid out for writing to a table clustered by well.
    """
    return (
        RunSeries(readings, RunPeriods.of(runs), step)
        .grid(sensors)
        .interpolated(by_well)
    )


def run_status(run_end: Column | str, as_of: datetime) -> Column:
    """Return 'activo' if the run has not ended by ``as_of``, else 'inactivo'. The start date is ignored."""
    return F.when(
        interval_end_micros(run_end) > to_epoch_micros(as_of), "activo"
    ).otherwise("inactivo")


def runs_with_status(runs: DataFrame, as_of: datetime) -> DataFrame:
    """Select the published run columns and add the ``estado_equipo`` status column."""
    return runs.select(*RUN_COLUMNS, run_status(RUN_END, as_of).alias("estado_equipo"))


def standardize_stoppages(stoppages: DataFrame) -> DataFrame:
    """Rename stoppage columns to the published schema. ``comentario`` is null if bronze lacks that column."""
    comment = (
        F.col("comentario")
        if "comentario" in stoppages.columns
        else F.lit(None).cast("string")
    )
    return stoppages.select(
        WELL,
        F.col("categoria_principal").alias("tipo_evento"),
        F.col("categoria_secundaria").alias("descripcion"),
        STOP_START,
        STOP_END,
        comment.alias("comentario"),
    )


def stoppages_by_run(stoppages: DataFrame, periods: RunPeriods) -> DataFrame:
    """Join each stoppage to every run that fully contains it. Stoppages that span a pump change are dropped."""
    matched_df = periods.contain(standardize_stoppages(stoppages))
    return matched_df.select(
        *RUN_KEY, "tipo_evento", "descripcion", STOP_START, STOP_END, "comentario"
    )


def summarize_wells(runs: DataFrame, as_of: datetime) -> DataFrame:
    """Return each well's latest run and distinct run count. A run with a null start date sorts as the latest."""
    sort_key = F.struct(
        interval_end_micros(RUN_START),
        RUN_NUMBER,
        interval_end_micros(RUN_END),
        RUN_START,
        RUN_END,
    )
    latest_per_run = runs.groupBy(*RUN_KEY).agg(F.max(sort_key).alias("latest"))
    latest_per_well = latest_per_run.groupBy(WELL).agg(
        F.max("latest").alias("latest"), F.count("*").alias("cantidad_equipos")
    )
    start = F.col("latest")[RUN_START]
    end = F.col("latest")[RUN_END]
    return latest_per_well.select(
        WELL,
        start.alias("fecha_entrada"),
        end.alias("ultima_salida"),
        run_status(end, as_of).alias("estado_actual"),
        "cantidad_equipos",
    )


def compute_tables(
    readings: DataFrame, runs: DataFrame, stoppages: DataFrame, as_of: datetime
) -> dict[str, DataFrame]:
    """Compute the five silver DataFrames from the three bronze tables, keyed by table name."""
    periods = RunPeriods.of(runs)
    series = RunSeries(readings, periods)
    return {
        SILVER_READINGS: series.grid().interpolated(),
        SILVER_CATALOG: series.catalog(),
        SILVER_RUNS: runs_with_status(runs, as_of),
        SILVER_STOPPAGES: stoppages_by_run(stoppages, periods),
        SILVER_WELLS: summarize_wells(runs, as_of),
    }


def build(lake: Lake, as_of: datetime) -> dict[str, DataFrame]:
    """Fully rebuild the five silver tables from bronze, publish them once all are written, and return them."""
    bronze_dfs = run_concurrently(
        lake.spark,
        lambda name: lake.bronze(name).published(),
        [READINGS, RUNS, STOPPAGES],
    )
    silver_dfs = compute_tables(*bronze_dfs, as_of)
    run_concurrently(
        lake.spark,
        lambda name: lake.silver(name).overwrite(silver_dfs[name]),
        silver_dfs,
    )
    for name in silver_dfs:
        lake.silver(name).publish()
    return {name: lake.silver(name).published() for name in silver_dfs}
