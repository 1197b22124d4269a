"""Tests that the rows read and written by a small incremental update stay roughly constant as history grows."""

import uuid
from collections.abc import Callable
from functools import partial

import pytest
from pumplake.schema import READINGS
from pumplake.session import overriding
from pumplake.sources.lake import Lake
from pumplake.streaming import batches, layers, monitors
from tests.building import make_runs_df

ROWS_PER_FILE = 2000


def count_io_rows(spark, action: Callable) -> int:
    """Return the total number of rows that Spark stages read from and write to files during ``action``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "")
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    attempts = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return sum(attempt.inputRecords() + attempt.outputRecords() for attempt in attempts)


def regular_readings(spark, first: int, count: int):
    ids_df = spark.range(first, first + count, numPartitions=1)
    return ids_df.selectExpr(
        "'7' AS pozo",
        "timestamp_seconds(600 * id + 1700000400) AS ts",
        "double(id) AS a",
    )


@pytest.mark.parametrize(
    "stream", ["deduplicate", "track_hourly_stats", "refresh_silver"]
)
def test_single_reading_batch_has_bounded_io(spark, lake, monkeypatch, stream):
    make_readings = partial(regular_readings, spark)
    module = layers if hasattr(layers, stream) else monitors
    monkeypatch.setattr(
        module, "for_each_batch", lambda lake, name, df, process_batch: process_batch
    )
    extra_args = (
        [make_runs_df(spark, [("7", 1, 0, None)])] if stream == "refresh_silver" else []
    )
    process_batch = getattr(module, stream)(lake, make_readings(0, 0), *extra_args)
    history_size = 10 * ROWS_PER_FILE * 6
    process_batch(make_readings(0, history_size), 0)
    process_batch(make_readings(history_size, 2), 1)
    assert (
        0
        < count_io_rows(
            spark, lambda: process_batch(make_readings(history_size + 2, 1), 2)
        )
        < 200
    )


def test_late_reading_io_does_not_grow_with_history(spark, monkeypatch):
    def measure_io(n_files: int) -> int:
        lake = Lake.scratch(spark, refreshable=True)
        runs = make_runs_df(spark, [("7", 1, 0, None)])
        process_batch = layers.refresh_silver(lake, regular_readings(spark, 0, 0), runs)
        process_batch(regular_readings(spark, 0, n_files * ROWS_PER_FILE), 0)
        return count_io_rows(
            spark,
            lambda: process_batch(regular_readings(spark, ROWS_PER_FILE // 2, 1), 1),
        )

    monkeypatch.setattr(
        layers, "for_each_batch", lambda lake, name, df, process_batch: process_batch
    )
    with overriding(spark, {"spark.sql.files.maxRecordsPerFile": str(ROWS_PER_FILE)}):
        assert 0 < measure_io(20) <= 1.1 * measure_io(2)


def test_batch_log_compacts_files_in_arrival_order(spark, lake, monkeypatch):
    monkeypatch.setattr(batches, "COMPACT_EVERY", 4)
    for batch_id in [*range(9), 8]:
        log_df = batches.write_batch_log(
            lake,
            "counting",
            "received",
            regular_readings(spark, 10 * batch_id, 10),
            batch_id,
        )
    compacted_file, _ = sorted(
        log_df.inputFiles(), key=lambda file: -spark.read.parquet(file).count()
    )
    assert [row.a for row in spark.read.parquet(compacted_file).collect()] == list(
        range(80)
    )
    assert sorted(row.a for row in log_df.collect()) == list(range(90))


def test_single_overheating_reading_has_bounded_io(spark, lake, monkeypatch):
    def make_overheating_readings(first: int, count: int):
        return regular_readings(spark, first, count).selectExpr(
            "pozo", "ts", "140D AS temperatura"
        )

    monkeypatch.setattr(
        monitors, "for_each_batch", lambda lake, name, df, process_batch: process_batch
    )
    process_batch = monitors.track_overheating(lake, make_overheating_readings(0, 0))
    history_size = 10 * ROWS_PER_FILE
    process_batch(make_overheating_readings(0, history_size), 0)
    assert (
        0
        < count_io_rows(
            spark,
            lambda: process_batch(make_overheating_readings(history_size + 100, 1), 1),
        )
        < 200
    )
