"""Streaming tests with late data and a crash injected after the second batch is written but before it is committed."""

from functools import partial
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from pumplake.operators.grid import GRID_STEP
from pumplake.operators.series import sessionize
from pumplake.plans import silver
from pumplake.schema import READINGS, SILVER_READINGS
from pumplake.streaming import batches, layers, monitors, replay
from tests.building import NAN, make_df, at_minute, collect_rows, make_runs_df


@pytest.fixture(autouse=True)
def crash_once(monkeypatch):
    """Make every stream fail after its second batch and reprocess it on restart, and force frequent compaction."""
    processed_batch_ids = []

    def for_each_batch(lake, name, stream, apply, mode="append"):
        def apply_with_failure(batch_df, batch_id):
            apply(batch_df, batch_id)
            processed_batch_ids.append(batch_id)
            if processed_batch_ids == [0, 1]:
                raise RuntimeError("made-up crash")

        return batches.for_each_batch(lake, name, stream, apply_with_failure, mode)

    def catch_up(writer, original_catch_up=replay.catch_up):
        if processed_batch_ids == [0]:
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                original_catch_up(writer)
        original_catch_up(writer)

    monkeypatch.setattr(layers, "for_each_batch", for_each_batch)
    monkeypatch.setattr(monitors, "for_each_batch", for_each_batch)
    monkeypatch.setattr(replay, "catch_up", catch_up)
    monkeypatch.setattr(batches, "COMPACT_EVERY", 1)
    yield
    assert processed_batch_ids[:3] == [0, 1, 1]


def make_batches(spark, sensor, *batch_rows):
    """Build one DataFrame of readings for well 7 from each list of (minute, value) tuples."""
    schema = f"pozo string, ts timestamp, {sensor} double"
    return [
        make_df(spark, schema, [("7", *row) for row in rows]) for rows in batch_rows
    ]


def test_deduplicate_drops_late_duplicates_and_keeps_distinct_values(spark, lake):
    first_batch = [(0, NAN), (0, NAN), (10, None), (None, 1.0)]
    second_batch = [(0, NAN), (0, 2.0), (10, None), (None, 1.0)]
    replay.replay(
        partial(layers.deduplicate, lake),
        make_batches(spark, "a", first_batch, second_batch),
    )
    assert collect_rows(layers.get_distinct_readings_table(lake).read(), "ts", "a") == [
        (0, 2.0),
        (0, "nan"),
        (10, None),
    ]
    assert (
        spark.read.parquet(lake.stream_folder("deduplicate", "quarantine")).count() == 2
    )


def test_late_first_reading_realigns_run_grid(spark, lake):
    runs_df = make_runs_df(spark, [("7", 1, 0, 50), ("7", 2, 60, None)])
    batch_dfs = make_batches(
        spark, "a", [(10, 9.0), (30, 9.0), (60, 5.0), (70, 6.0)], [(3, 1.0), (23, 3.0)]
    )
    replay.replay(partial(layers.refresh_silver, lake, runs=runs_df), batch_dfs)
    actual = collect_rows(lake.silver(SILVER_READINGS).read(), "ts", "a")
    assert actual == [(3, 1.0), (13, 2.0), (23, 3.0), (60, 5.0), (70, 6.0)]


def test_incremental_append_matches_full_rebuild(spark, lake):
    rng = Random(6)
    schema = "pozo string, ts timestamp, a double, b double"

    def make_reading(well: int, batch_id: int) -> tuple:
        values = [rng.choice([None, rng.random()]) for _ in "ab"]
        return str(well), 100 * batch_id + rng.choice([*range(0, 100, 10), 95]), *values

    batch_rows = [
        [
            make_reading(well, batch_id)
            for well in range(80)
            for _ in range(rng.randrange(5))
        ]
        for batch_id in range(3)
    ]
    runs_df = make_runs_df(
        spark, [(str(well), well % 2 or None, 0, None) for well in range(80)]
    )
    replay.replay(
        partial(layers.refresh_silver, lake, runs=runs_df),
        [make_df(spark, schema, rows) for rows in batch_rows],
    )
    all_readings_df = make_df(
        spark, schema, [row for rows in batch_rows for row in rows]
    )
    assert collect_rows(lake.silver(SILVER_READINGS).read()) == collect_rows(
        silver.interpolate_readings(all_readings_df, runs_df)
    )


def test_merging_late_readings_matches_full_rebuild(spark, lake, monkeypatch):
    monkeypatch.setattr(layers, "PATCH_REACH", 5 * GRID_STEP)
    rng = Random(7)
    schema = "pozo string, ts timestamp, a double, b double"

    def make_reading(well: int, end_minute: int) -> tuple:
        minute = rng.randrange(0, end_minute, 10) + rng.choice([0, 0, 0, 0, 0, 3])
        non_null_rates = [0.8, 0.7 * (minute < well % 4 * 120)]
        return (
            str(well),
            minute,
            *[rng.random() if rng.random() < rate else None for rate in non_null_rates],
        )

    batch_specs = [(25, 300), (1, 300), (2, 340), (1, 500)]
    batch_rows = [
        [make_reading(well, end_minute) for well in range(150) for _ in range(count)]
        for count, end_minute in batch_specs
    ]
    runs_df = make_runs_df(
        spark, [(str(well), well % 2 or None, 0, None) for well in [*range(150), 3, 4]]
    )
    replay.replay(
        partial(layers.refresh_silver, lake, runs=runs_df),
        [make_df(spark, schema, rows) for rows in batch_rows],
    )
    all_readings_df = make_df(
        spark, schema, [row for rows in batch_rows for row in rows]
    )
    assert collect_rows(lake.silver(SILVER_READINGS).read()) == collect_rows(
        silver.interpolate_readings(all_readings_df, runs_df)
    )


def test_hourly_stats_count_late_readings_exactly_once(spark, lake):
    batch_dfs = make_batches(
        spark,
        "a",
        [(0, 1.0), (70_000, 5.0)],
        [(59, 4.0), (59, 4.0), (60, 2.0), (1, NAN)],
    )
    replay.replay(partial(monitors.track_hourly_stats, lake), batch_dfs)
    stats = collect_rows(
        monitors.hourly_stats(lake).read(),
        "hour_start",
        "value_count",
        "max_value",
        "mean_value",
    )
    assert stats == [(0, 3, 4.0, 3.0), (60, 1, 2.0, 2.0), (69_960, 1, 5.0, 5.0)]


def test_older_reading_does_not_overwrite_latest_value(spark, lake):
    batch_dfs = make_batches(
        spark, "a", [(10, 1.0), (10, 2.0)], [(0, 9.0), (20, NAN), (30, None)]
    )
    replay.replay(partial(monitors.track_latest_values, lake), batch_dfs)
    week_minutes = 7 * 24 * 60
    assert collect_rows(
        monitors.read_latest_values(lake, at_minute(week_minutes + 10))
    ) == [("7", "a", 10, 2.0, False)]
    assert collect_rows(
        monitors.read_latest_values(lake, at_minute(week_minutes + 11)), "stale"
    ) == [(True,)]


def test_run_coverage_counts_each_reading_exactly_once(spark, lake):
    runs_df = make_runs_df(spark, [("7", None, 0, None), ("7", None, 5, None)])
    batch_dfs = make_batches(
        spark, "a", [(10, NAN), (-1, 1.0)], [(0, None), (20, 1.0), (20, 1.0)]
    )
    replay.replay(partial(monitors.track_run_coverage, lake, runs=runs_df), batch_dfs)
    assert collect_rows(
        monitors.run_coverage(lake).read(), "total_rows", "valid_rows", "valid_share"
    ) == [(4, 3, 0.75)]


def test_late_reading_merges_two_alerts(spark, lake):
    overheat_rows = [(minute, 131.0) for minute in (0, 10, 20, 60, 70, 80, 110, 120)]
    batch_dfs = make_batches(
        spark, "temperatura", overheat_rows, [(40, 150.0), (95, 130.0)]
    )
    replay.replay(partial(monitors.track_overheating, lake), batch_dfs)
    assert collect_rows(monitors.overheat_alerts(lake).read()) == [
        ("7", 0, 80, 7, 150.0)
    ]


def test_incremental_sessionization_matches_full_recompute(spark, lake):
    rng = Random(2)
    schema = "pozo string, ts timestamp, temperatura double"

    def make_overheat_readings(well: str) -> list[tuple]:
        start = rng.randrange(0, 300, 10)
        return [
            (well, start + 10 * rng.randrange(12), rng.uniform(131, 150))
            for _ in range(rng.randrange(7))
        ]

    batch_rows = [
        [row for well in range(200) for row in make_overheat_readings(str(well))]
        for _ in range(4)
    ]
    replay.replay(
        partial(monitors.track_overheating, lake),
        [make_df(spark, schema, rows) for rows in batch_rows],
    )
    peaks_df = (
        make_df(spark, schema, sum(batch_rows, []))
        .groupBy("pozo", "ts")
        .max()
        .toDF("pozo", "ts", "peak")
    )
    expected_df = sessionize(peaks_df, ["pozo"], "ts", "peak", 3 * GRID_STEP).filter(
        "points >= 3"
    )
    assert collect_rows(monitors.overheat_alerts(lake).read()) == collect_rows(
        expected_df
    )


def test_readings_and_stoppages_join_in_either_arrival_order(spark, lake):
    reading_batches = make_batches(
        spark, "corriente", [(0, 0.0), (10, 40.0)], [(15, None), (20, 0.5), (3000, 0.0)]
    )
    stoppage_batches = [
        make_df(spark, "pozo string, fecha_inicio timestamp, fecha_fin timestamp", rows)
        for rows in (
            [("7", 0, 20)],
            [("7", 0, 20), ("7", 10, 4000), ("7", 30, 40), ("7", 0, None)],
        )
    ]
    replay.replay(
        partial(monitors.track_stoppage_evidence, lake),
        reading_batches,
        stoppage_batches,
    )
    evidence_df = monitors.stoppage_evidence(lake).read().drop(batches.BATCH_COLUMN)
    assert collect_rows(evidence_df) == [
        ("7", 0, 20, 3, 1, 1),
        ("7", 10, 4000, 4, 2, 1),
    ]
