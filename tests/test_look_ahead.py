"""Data leakage tests: a held-out well's scores must not depend on its future readings or on the target."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from pumplake.models import run_life, stoppages, temperature
from pumplake.sources.snapshot import SNAPSHOT_AS_OF, Snapshot
from tests.comparing import assert_same_rows
from tests.dirty_snapshot import START

MODELS = {
    "forecast": lambda lake, readings, _: temperature.forecast(lake, readings),
    "estimated": lambda lake, readings, _: temperature.estimate_temperature(
        lake, readings
    ),
    "risk": stoppages.risk,
}


@pytest.mark.parametrize("score", MODELS)
def test_scores_have_no_data_leakage(spark, lake, dirty, score):
    snapshot = Snapshot(spark, dirty)
    cutoff = START + timedelta(hours=9)
    is_test_well = F.col("pozo") == "12"
    point_in_time_df = snapshot.readings.filter(~is_test_well | (F.col("ts") < cutoff))
    if score == "estimated":
        point_in_time_df = point_in_time_df.withColumn(
            "temperatura", F.when(~is_test_well, F.col("temperatura"))
        )

    def compute_scores(readings_df):
        scored_df = MODELS[score](lake, readings_df, snapshot.stoppages)
        return (
            scored_df.filter(is_test_well & (F.col("hour_start") < cutoff))
            .select("hour_start", score)
            .toArrow()
        )

    full_history_scores = compute_scores(snapshot.readings)
    assert len(full_history_scores) > 5
    assert_same_rows(
        compute_scores(point_in_time_df), full_history_scores, tolerance=1e-6
    )


def test_remaining_days_prediction_ignores_future_readings_and_run_end(
    spark, lake, samples
):
    snapshot = Snapshot(spark, samples / "sf0.01")

    def predict_held_out(readings_df, runs_df):
        return run_life.predict_remaining_days(
            lake, readings_df, runs_df, SNAPSHOT_AS_OF
        ).filter("held_out")

    full_history_df = predict_held_out(snapshot.readings, snapshot.runs)
    assert full_history_df.agg(F.max("predicted_days")).first()[0] > 120
    run_stats_df = (
        full_history_df.filter("days_left > 0")
        .groupBy("pozo", "run_start")
        .agg(F.count("*"), F.min("fecha"))
    )
    well, run_start, _, cutoff_date = max(
        run_stats_df.collect(), key=lambda run: run[2]
    )
    is_test_well = F.col("pozo") == well
    end_column = "fecha_salida_operacion"
    point_in_time_df = snapshot.readings.filter(
        ~is_test_well | (F.to_date("ts") <= cutoff_date)
    )
    masked_df = predict_held_out(
        point_in_time_df,
        snapshot.runs.withColumn(end_column, F.when(~is_test_well, F.col(end_column))),
    )
    is_test_day = (
        is_test_well
        & (F.col("run_start") == run_start)
        & (F.col("fecha") == cutoff_date)
    )
    assert_same_rows(
        *[
            df.filter(is_test_day).select("predicted_days")
            for df in (masked_df, full_history_df)
        ],
        1e-3
    )
