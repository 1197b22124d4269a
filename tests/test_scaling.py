"""Scaling tests: shuffle volume stays low, and larger inputs increase task count rather than task size."""

import uuid
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumplake import settings
from pumplake.analytics import timeseries
from pumplake.analytics.diagnosis import flag_stopped_readings
from pumplake.audits.readings import count_readings_by_outcome
from pumplake.operators.intervals import count_within_intervals
from pumplake.plans import gold, refresh, silver
from pumplake.schema import READINGS, RUNS, SILVER_READINGS
from pumplake.session import SMALL_SPLIT_SETTINGS, small_splits
from pumplake.sources.lake import Lake
from pumplake.sources.scratch import materialize
from pumplake.streaming import layers, monitors
from tests.building import MIDNIGHT, make_df, collect_rows, make_runs_df

WELLS, STEPS, TASK_ROWS = 20, 288, 500
TOTAL_ROWS = WELLS * STEPS


@pytest.fixture
def narrow(spark) -> SparkSession:
    """Return a session with a small target task size and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set(settings.TASK_ROWS, TASK_ROWS)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def readings(narrow) -> DataFrame:
    """Return two days of readings per well at ten-minute intervals. Each value is the reading's step index."""
    steps_df = narrow.range(TOTAL_ROWS, numPartitions=1).selectExpr(
        f"string(id div {STEPS}) AS pozo", f"id % {STEPS} AS step"
    )
    ts_expr = f"timestamp_seconds({int(MIDNIGHT.timestamp())} + 600 * step) AS ts"
    return materialize(
        steps_df.selectExpr("pozo", ts_expr, "double(step) AS a"), "readings"
    )


def collect_stage_metrics(spark: SparkSession, action: Callable) -> list:
    """Run ``action`` and return Spark's metrics for the stages it triggers."""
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
    return [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def count_shuffled_rows(spark: SparkSession, action: Callable) -> int:
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def test_hourly_stats_merge_with_stored_stats_in_one_shuffle(
    narrow, readings, monkeypatch
):
    monkeypatch.setattr(
        monitors, "for_each_batch", lambda lake, name, stream, apply: apply
    )
    lake = Lake.scratch(narrow)
    num_hours = TOTAL_ROWS // 6
    process_batch = monitors.track_hourly_stats(lake, readings)
    process_batch(readings, 0)
    assert (
        count_shuffled_rows(narrow, lambda: process_batch(readings, 1)) < 4 * num_hours
    )
    stored_df = monitors.hourly_stats(lake).read()
    assert collect_rows(stored_df.groupBy("value_count").agg(F.count("*"))) == [
        (12, num_hours)
    ]


def test_overlapping_small_splits_contexts_restore_settings(narrow):
    def get_split_settings() -> dict:
        return {key: narrow.conf.get(key) for key in SMALL_SPLIT_SETTINGS}

    original_settings = get_split_settings()
    first_context = small_splits(narrow)
    second_context = small_splits(narrow)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert get_split_settings() == SMALL_SPLIT_SETTINGS
    assert get_split_settings() == original_settings


@pytest.fixture
def runs(narrow) -> DataFrame:
    return make_runs_df(narrow, [(str(well), 1, 0, None) for well in range(WELLS)])


def test_data_loss_audit_does_not_shuffle_readings(narrow, readings, runs):
    overlapping_df = make_runs_df(
        narrow, [("0", 1, 10, 30), ("0", 2, 20, 40), ("0", 3, 40, 40), ("0", 4, 60, 65)]
    )
    actual = []
    all_runs_df = runs.filter("pozo != '0'").union(overlapping_df)
    assert (
        count_shuffled_rows(
            narrow,
            lambda: actual.extend(
                collect_rows(count_readings_by_outcome(readings, all_runs_df))
            ),
        )
        < TOTAL_ROWS / 10
    )
    assert actual[:2] == [
        ("0", STEPS, 0, STEPS - 5, 1, 0, 4),
        ("1", STEPS, 0, 0, 0, 0, STEPS),
    ]


def get_partition_sizes(df: DataFrame) -> list[int]:
    return [
        size
        for (size,) in collect_rows(df.groupBy(F.spark_partition_id()).count(), "count")
    ]


def test_daily_documents_have_bounded_partition_size(readings):
    silver_df = readings.selectExpr("*", "1L AS numero_equipo")
    sizes = get_partition_sizes(
        gold.build_daily_documents(silver_df, gold.sensor_coverage(silver_df))
    )
    assert sum(sizes) == 2 * WELLS and max(sizes) * STEPS / 2 <= 2 * TASK_ROWS


def test_documents_are_clustered_and_rewritten_without_shuffling_text(narrow, readings):
    silver_df = readings.selectExpr("*", "1L AS numero_equipo")
    lake = Lake.scratch(narrow, refreshable=True)
    unclustered_count = count_shuffled_rows(
        narrow, lambda: gold.write_tables(Lake.scratch(narrow), silver_df)
    )
    clustered_count = count_shuffled_rows(
        narrow, lambda: gold.write_tables(lake, silver_df)
    )
    assert (
        clustered_count == unclustered_count + gold.sensor_coverage(silver_df).count()
    )

    documents_table = lake.documents()
    stale_keys_df = make_df(narrow, "pozo string, id string", [("0", "0-1-20230824")])
    stages = collect_stage_metrics(
        narrow,
        lambda: documents_table.replace(stale_keys_df, documents_table.read().limit(0)),
    )
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 3000
    assert documents_table.read().count() == 2 * WELLS - 1


def test_bucket_means_have_bounded_partition_size(readings):
    sizes = get_partition_sizes(timeseries.compute_bucket_means(readings))
    assert sum(sizes) == TOTAL_ROWS and max(sizes) <= 2 * TASK_ROWS


def test_downsampled_series_have_bounded_partition_size(readings):
    downsampled_df = timeseries.downsample_sensor(readings, "a")
    sizes = get_partition_sizes(downsampled_df)
    assert sum(sizes) == TOTAL_ROWS and max(sizes) <= 4 * TASK_ROWS
    assert collect_rows(downsampled_df.filter("kept").groupBy("a").count()) == [
        (0, WELLS),
        (STEPS - 1, WELLS),
    ]


def test_deduplication_against_stored_readings_uses_one_shuffle(
    narrow, readings, monkeypatch
):
    monkeypatch.setattr(
        layers, "for_each_batch", lambda lake, name, stream, apply: apply
    )
    lake = Lake.scratch(narrow)
    process_batch = layers.deduplicate(lake, readings)
    process_batch(readings.filter("a % 2 = 0"), 0)
    assert (
        count_shuffled_rows(narrow, lambda: process_batch(readings, 1))
        < 1.6 * TOTAL_ROWS
    )
    assert collect_rows(
        layers.get_distinct_readings_table(lake).read()
    ) == collect_rows(readings)


def test_flagging_stoppages_without_broadcast_interpolates_once(narrow, readings, runs):
    grid_df = silver.interpolate_readings(readings, runs)
    actual = []
    narrow.conf.set(settings.BROADCAST_BYTES, "-1")
    stoppages_df = make_df(
        narrow,
        "pozo string, fecha_inicio timestamp, fecha_fin timestamp",
        [("0", 0, 20), ("0", 10, 1e6)],
    )

    def collect_flag_counts() -> None:
        actual.extend(
            collect_rows(
                flag_stopped_readings(grid_df, stoppages_df)
                .groupBy("stopped_since")
                .count()
            )
        )

    assert count_shuffled_rows(narrow, collect_flag_counts) < 2.2 * TOTAL_ROWS
    assert actual == [(None, TOTAL_ROWS - STEPS), (0, 2), (10, STEPS - 2)]


def test_rolling_windows_shuffle_each_reading_once_per_period(narrow, readings):
    rolling_df = timeseries.compute_rolling_24h_stats(readings, ["a"])
    actual = []
    assert (
        count_shuffled_rows(narrow, lambda: actual.extend(collect_rows(rolling_df)))
        == 2 * TOTAL_ROWS
    )
    assert len(actual) == TOTAL_ROWS and actual[200] == ("0", 2000, 144, 128.5, 200.0)


def test_count_within_intervals_scales_task_count_with_input(narrow, readings):
    ts_micros, actual = F.unix_micros("ts"), []
    intervals_df = materialize(
        readings.groupBy("pozo").agg(
            F.min(ts_micros).alias("start"), F.max(ts_micros).alias("end")
        ),
        "spans",
    )
    counts_df = count_within_intervals(
        intervals_df, readings, ["pozo"], ts_micros, low=F.col("a") < 200
    )
    stages = collect_stage_metrics(
        narrow, lambda: actual.extend(collect_rows(counts_df, "low"))
    )
    rows_per_task = [stage.shuffleReadRecords() / stage.numTasks() for stage in stages]
    assert actual == [(200,)] * WELLS and max(rows_per_task) <= 1.1 * TASK_ROWS


def test_refresh_shuffles_only_selected_wells_once(narrow, readings, runs):
    lake = Lake.scratch(narrow, refreshable=True)
    lake.bronze(READINGS).overwrite(readings)
    lake.bronze(RUNS).overwrite(runs)
    expected = collect_rows(
        lake.silver(SILVER_READINGS).overwrite(
            silver.interpolate_readings(readings, runs)
        )
    )
    even_wells_df = runs.filter("int(pozo) % 2 = 0").select("pozo")
    assert (
        count_shuffled_rows(
            narrow, lambda: refresh.refresh_readings(lake, even_wells_df)
        )
        < 0.6 * TOTAL_ROWS
    )
    assert collect_rows(lake.silver(SILVER_READINGS).read()) == expected


def test_appending_to_every_run_does_not_shuffle_stored_history(
    narrow, readings, runs, monkeypatch
):
    monkeypatch.setattr(
        layers, "for_each_batch", lambda lake, name, stream, apply: apply
    )
    lake = Lake.scratch(narrow, refreshable=True)
    process_batch = layers.refresh_silver(lake, readings, runs)
    is_last = F.col("a") == STEPS - 1
    process_batch(readings.filter(~is_last), 0)
    assert (
        count_shuffled_rows(narrow, lambda: process_batch(readings.filter(is_last), 1))
        < TOTAL_ROWS / 4
    )
    assert collect_rows(
        lake.silver(SILVER_READINGS).read(), *readings.columns
    ) == collect_rows(readings)
