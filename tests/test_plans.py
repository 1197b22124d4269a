"""Tests for the physical plans used to process the largest tables."""

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from pumplake.plans import gold, silver
from pumplake.plans.attribution import RunPeriods
from pumplake.sources.scratch import materialize
from pumplake.sources.snapshot import Snapshot
from tests.building import make_df, make_runs_df


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def interpolated(spark, dirty) -> DataFrame:
    snapshot = Snapshot(spark, dirty)
    return silver.interpolate_readings(snapshot.readings, snapshot.runs)


def test_interpolation_uses_one_shuffle_one_sort_and_no_python_udfs(
    interpolated, plan_of
):
    plan = plan_of(interpolated)
    assert (plan.count("Exchange hashpartitioning"), plan.count("- Sort ")) == (1, 1)
    assert not any(
        node in plan
        for node in ("Python", "Arrow", "Cartesian", "NestedLoop", "source_file")
    )


def test_gold_scans_silver_once_per_table_and_never_shuffles_text(
    interpolated, plan_of
):
    silver_df = materialize(interpolated, "silver")
    assert plan_of(gold.sensor_coverage(silver_df)).count("FileScan") == 1
    plan = plan_of(
        gold.build_daily_documents(
            silver_df, materialize(gold.sensor_coverage(silver_df), "coverage")
        )
    )
    assert plan.count("FileScan") == 2
    assert plan.index("concat_ws") < plan.index("Exchange")


def test_runs_too_large_to_broadcast_are_joined_on_well_and_day(
    strained, dirty, plan_of
):
    snapshot = Snapshot(strained, dirty)
    plan = plan_of(RunPeriods.of(snapshot.runs).spans(snapshot.readings))
    assert "Broadcast" not in plan and "corriente" not in plan
    assert any(
        "hashpartitioning(pozo" in line and "_day" in line for line in plan.splitlines()
    )


def test_large_scale_plan_scans_sensor_columns_once(
    strained, dirty, plan_of, monkeypatch
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args):
        plans.append(plan_of(writer._df))
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    snapshot = Snapshot(strained, dirty)
    plans.append(plan_of(silver.interpolate_readings(snapshot.readings, snapshot.runs)))
    assert "_slice" in plans[-1] and not any("Broadcast" in plan for plan in plans)
    assert (
        sum(
            "FileScan" in line and "corriente" in line
            for plan in plans
            for line in plan.splitlines()
        )
        == 1
    )


def test_century_long_gap_is_filled_across_many_partitions(spark):
    century_minutes = 100 * 365 * 24 * 60
    readings_df = make_df(
        spark,
        "pozo string, ts timestamp, a double",
        [("1", minute, minute / 10) for minute in (0, 10, century_minutes)],
    )
    grid_df = silver.interpolate_readings(
        readings_df, make_runs_df(spark, [("1", 1, 0, None)])
    )
    _, sizes, sums = zip(
        *grid_df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.sum("a")).collect()
    )
    num_points = century_minutes // 10 + 1
    assert (sum(sizes), sum(sums)) == (num_points, num_points * (num_points - 1) / 2)
    assert max(sizes) <= 3 * num_points / min(spark.sparkContext.defaultParallelism, 8)
