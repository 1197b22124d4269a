"""Queries that run the streaming jobs on a snapshot. Each takes ``(spark, data_dir)`` and returns the job's output.

The snapshot is replayed into a scratch lake in three batches, and the stream is stopped and restarted from its
checkpoint between them. Results do not depend on the order of the readings or on the batch boundaries.
"""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pumplake.schema import (
    LEDGER,
    LINEAGE_COLUMNS,
    SILVER_READINGS,
    STOP_END,
    STOP_START,
    TIME,
    WELL,
)
from pumplake.sources.deliveries import FILE_FAMILIES
from pumplake.sources.lake import Lake
from pumplake.sources.snapshot import SNAPSHOT_AS_OF, Snapshot
from pumplake.streaming import layers, monitors
from pumplake.streaming.batches import BATCH_COLUMN
from pumplake.streaming.replay import split_into_batches, out_of_order, replay


def stream_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream, ignoring lineage columns. Return one row per distinct reading that has a timestamp."""
    lake = Lake.scratch(spark)
    readings = Snapshot(spark, data_dir).readings
    replay(partial(layers.deduplicate, lake), out_of_order(readings))
    return layers.get_distinct_readings_table(lake).read()


def stream_silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver readings, built incrementally and updated when late readings arrive."""
    snapshot = Snapshot(spark, data_dir)
    lake = Lake.scratch(spark, refreshable=True)
    replay(
        partial(layers.refresh_silver, lake, runs=snapshot.runs),
        split_into_batches(snapshot.readings, "ingestion_timestamp"),
    )
    return lake.silver(SILVER_READINGS).read()


def stream_hourly_sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, min, max and mean of finite values per well, UTC hour and sensor, including late readings."""
    lake = Lake.scratch(spark)
    replay(
        partial(monitors.track_hourly_stats, lake),
        _out_of_order_readings(Snapshot(spark, data_dir)),
    )
    return monitors.hourly_stats(lake).read().drop("value_sum", BATCH_COLUMN)


def stream_latest_values(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_AS_OF
) -> DataFrame:
    """Return the latest value per well and sensor, flagged as stale after a week without data."""
    # AQE cannot repartition streaming state, so use a separate session with one shuffle partition per core.
    stream_session = spark.newSession()
    stream_session.conf.set(
        "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    )
    lake = Lake.scratch(stream_session)
    replay(
        partial(monitors.track_latest_values, lake),
        _out_of_order_readings(Snapshot(stream_session, data_dir)),
    )
    return monitors.read_latest_values(
        Lake(spark, lake.root, namespace=lake.namespace), as_of
    )


def stream_run_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw reading count and the non-null ratio per pump run and sensor."""
    snapshot = Snapshot(spark, data_dir)
    lake = Lake.scratch(spark)
    replay(
        partial(monitors.track_run_coverage, lake, runs=snapshot.runs),
        _out_of_order_readings(snapshot),
    )
    return monitors.run_coverage(lake).read().drop(BATCH_COLUMN)


def stream_overheat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per episode of motor temperatures above 130 C, merging episodes that late readings connect."""
    lake = Lake.scratch(spark)
    readings = Snapshot(spark, data_dir).readings
    replay(
        partial(monitors.track_overheating, lake),
        out_of_order(readings.select(WELL, TIME, "temperatura")),
    )
    return monitors.overheat_alerts(lake).read()


def stream_readings_during_stoppages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that show an idle or a running pump during each reported stoppage.

    This confirms whether the pump actually stopped, regardless of which stream arrives first.
    """
    snapshot = Snapshot(spark, data_dir)
    lake = Lake.scratch(spark)
    replay(
        partial(monitors.track_stoppage_evidence, lake),
        out_of_order(snapshot.readings.select(WELL, TIME, "corriente")),
        split_into_batches(
            snapshot.stoppages.select(
                WELL, STOP_START, STOP_END, "ingestion_timestamp"
            ),
            "ingestion_timestamp",
        ),
    )
    return monitors.stoppage_evidence(lake).read().drop(BATCH_COLUMN)


def _out_of_order_readings(snapshot: Snapshot) -> list[DataFrame]:
    return out_of_order(snapshot.readings.drop(*LINEAGE_COLUMNS))
