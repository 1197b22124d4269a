"""Pump fleet metrics by brand and model: size, reliability, run life and operating range."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumplake.analytics.downtime import merge_stoppages, to_stoppage_intervals
from pumplake.functions.clock import (
    DAY,
    to_epoch_micros,
    sum_durations,
    micros_to_hours,
    local_day,
    interval_end_micros,
    periods,
)
from pumplake.functions.columns import label_or_unknown
from pumplake.operators.intervals import merge_intervals
from pumplake.operators.reshape import aggregate_sensors
from pumplake.operators.running import totals_as_of
from pumplake.plans.attribution import RunPeriods
from pumplake.schema import FIELD_ZONE, RUN_END, RUN_START, TIME, WELL, sensor_columns
from pumplake.session import create_small_df
from pumplake.sources.scratch import materialize

# A rank error of at most 1 / 2000 leaves headroom to merge many partial sketches and stay within a 0.5% bound.
QUANTILE_ACCURACY = 2_000

# 2 ** 14 HyperLogLog registers keep the standard error of distinct counts below 1%.
HLL_LG_CONFIG_K = 14


def _brand_column() -> Column:
    return label_or_unknown("marca_bomba").alias("brand")


def count_installed_pumps_by_day(
    runs: DataFrame, as_of: datetime, timezone: str = FIELD_ZONE
) -> DataFrame:
    """Count wells with a pump, an installation or a removal, per brand and local day before ``as_of``.

    Runs are reduced to deltas per brand and day, so only the running total is exploded into days, never the runs.
    """
    as_of_day = F.unix_date(
        local_day(F.timestamp_micros(F.lit(to_epoch_micros(as_of) - 1)), timezone)
    )
    start_day, end_day = (
        F.unix_date(local_day(bound, timezone)).cast("long")
        for bound in (RUN_START, RUN_END)
    )
    run_intervals = (
        runs.filter(F.unix_micros(RUN_START) <= interval_end_micros(RUN_END))
        .select(
            _brand_column(),
            WELL,
            start_day.alias("start"),
            F.least(end_day, as_of_day).alias("end"),
            end_day.alias("pulled_on"),
        )
        .filter("start <= end")
    )
    presence_events = merge_intervals(
        run_intervals, ["brand", WELL], width=1
    ).selectExpr(
        "brand",
        "inline(array(struct(start AS day, 'arrives' AS event), struct(end + 1 AS day, 'is_gone' AS event)))",
    )
    workover_events = run_intervals.selectExpr(
        "brand",
        WELL,
        """inline(array(
            struct(start AS day, 'installed' AS event),
            struct(if(pulled_on = end, end, null) AS day, 'pulled' AS event)))""",
    )
    event_types = ["arrives", "is_gone", "installed", "pulled"]
    brand_window = Window.partitionBy("brand").orderBy("day")
    return (
        presence_events.union(workover_events.dropna().distinct().drop(WELL))
        .groupBy("brand", "day")
        .agg(*[F.expr(f"count_if(event = '{name}') AS {name}") for name in event_types])
        .withColumns(
            {
                "wells": F.expr("sum(arrives - is_gone)").over(brand_window),
                "next_day": F.lead("day").over(brand_window),
            }
        )
        .filter("wells > 0")
        .withColumn("each_day", F.expr("explode(sequence(day, next_day - 1))"))
        .selectExpr(
            "date_from_unix_date(int(each_day)) AS fecha",
            "brand",
            "wells",
            "if(each_day = day, installed, 0) AS wells_installed",
            "if(each_day = day, pulled, 0) AS wells_pulled",
        )
    )


def compute_reliability_metrics(
    runs: DataFrame, stoppages: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute mean time between failures (MTBF) and mean time to restart (MTTR) per model, per brand and fleet-wide.

    A failure is an unplanned episode. Exposure starts no earlier than the field's first reported stoppage, since
    nothing was observed before it. A run's failure count is its well's cumulative count at the end of the run minus
    that at the start, which avoids joining runs to episodes.
    """
    as_of_micros = to_epoch_micros(as_of)
    (observation_start,) = (
        to_stoppage_intervals(stoppages)
        .agg(F.coalesce(F.min("start"), F.lit(as_of_micros)))
        .first()
    )
    exposures = (
        runs.filter(F.col(RUN_START).isNotNull())
        .select(
            WELL,
            _brand_column(),
            label_or_unknown("modelo_bomba").alias("model"),
            F.greatest(F.unix_micros(RUN_START), F.lit(observation_start)).alias(
                "since"
            ),
            F.least(interval_end_micros(RUN_END), F.lit(as_of_micros)).alias("until"),
        )
        .filter("since < until")
    )
    endpoints_expr = "inline(array(struct(since AS at, -count AS weight), struct(until AS at, count AS weight)))"
    endpoints = (
        exposures.groupBy(*exposures.columns)
        .count()
        .selectExpr(WELL, "brand", "model", endpoints_expr)
    )
    unplanned_episodes = materialize(
        merge_stoppages(stoppages).filter("unplanned"), "episodes"
    )
    running_sums = {"failed": F.lit(1), "down": F.expr("end - start")}
    endpoint_totals = totals_as_of(
        endpoints,
        unplanned_episodes,
        [WELL],
        F.col("at") - 1,
        F.col("start"),
        sums=running_sums,
    )
    # A rollup over empty input has no grand total, so add a zero-weight row to guarantee the fleet-level row.
    placeholder_row = create_small_df(
        runs.sparkSession, [(0, 0)], "weight long, failed long"
    )
    return (
        endpoint_totals.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup("brand", "model")
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'model' WHEN 1 THEN 'brand' ELSE 'fleet' END AS level"
            ),
            F.expr("sum(greatest(weight, 0)) AS runs"),
            micros_to_hours(
                sum_durations(F.expr("cast(weight AS decimal(15)) * at"))
            ).alias("exposure_hours"),
            F.expr("sum(weight * failed) AS failures"),
            micros_to_hours(
                sum_durations(F.expr("cast(weight AS decimal(15)) * down"))
            ).alias("down_hours"),
        )
        .filter("runs > 0 OR level = 'fleet'")
        .selectExpr(
            *["level", "brand", "model", "runs", "exposure_hours", "failures"],
            "try_divide(exposure_hours, failures) AS mtbf_hours",
            "try_divide(down_hours, failures) AS mttr_hours",
        )
    )


def run_lives(runs: DataFrame, as_of: datetime) -> DataFrame:
    """Return each started run's ``brand``, its ``life`` in microseconds up to ``as_of``, and an ``is_pulled`` flag."""
    as_of_micros = to_epoch_micros(as_of)
    start = F.unix_micros(RUN_START)
    end = interval_end_micros(RUN_END)
    lifetime = F.least(end, F.lit(as_of_micros)) - start
    return runs.filter(lifetime > 0).select(
        _brand_column(),
        lifetime.alias("life"),
        (end <= as_of_micros).alias("is_pulled"),
    )


def estimate_survival_curves(runs: DataFrame, as_of: datetime) -> DataFrame:
    """Estimate each brand's Kaplan-Meier curve of run life in whole days. Pumps still installed are censored."""
    brand_window = Window.partitionBy("brand").rowsBetween(Window.unboundedPreceding, 0)
    survival = F.product(F.expr("1 - pulled / at_risk")).over(
        brand_window.orderBy("life_days")
    )
    return (
        run_lives(runs, as_of)
        .groupBy("brand", periods(F.col("life"), DAY).cast("int").alias("life_days"))
        .agg(
            F.count_if("is_pulled").alias("pulled"),
            F.count_if(~F.col("is_pulled")).alias("censored"),
        )
        .withColumn(
            "at_risk",
            F.expr("sum(pulled + censored)").over(
                brand_window.orderBy(F.desc("life_days"))
            ),
        )
        .select(
            "brand",
            "life_days",
            "at_risk",
            "pulled",
            "censored",
            survival.alias("survival"),
        )
    )


def compute_operating_envelopes(readings: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute approximate 5th, 50th and 95th percentiles per pump model and sensor, using mergeable sketches."""
    model_readings = RunPeriods.of(
        runs.withColumn("_model", label_or_unknown("modelo_bomba")), ["_model"]
    ).pair(readings)
    percentiles = (
        f"percentile_approx({{finite}}, array(0.05, 0.5, 0.95), {QUANTILE_ACCURACY})"
    )
    return (
        aggregate_sensors(
            model_readings,
            ["_model"],
            sensor_columns(readings),
            value_count="count({finite})",
            p=percentiles,
        )
        .filter("value_count > 0")
        .selectExpr(
            "_model AS model",
            "sensor",
            "value_count",
            "p[0] AS p05",
            "p[1] AS p50",
            "p[2] AS p95",
        )
    )


def reporting_wells(readings: DataFrame, timezone: str = FIELD_ZONE) -> DataFrame:
    """Estimate the number of distinct wells reporting each sensor, per local day and over a trailing 30-day window.

    The trailing count merges the daily HyperLogLog sketches, so the readings are aggregated only once.
    """
    dated_readings = readings.filter(F.col(TIME).isNotNull()).withColumn(
        "_day", local_day(TIME, timezone)
    )
    trailing_window = (
        Window.partitionBy("sensor").orderBy(F.unix_date("fecha")).rangeBetween(-29, 0)
    )
    return (
        aggregate_sensors(
            dated_readings,
            [WELL, "_day"],
            sensor_columns(readings),
            count="count({finite})",
        )
        .filter("count > 0")
        .groupBy(F.col("_day").alias("fecha"), "sensor")
        .agg(
            F.sum("count").alias("value_count"),
            F.hll_sketch_agg(F.xxhash64(WELL), HLL_LG_CONFIG_K).alias("sketch"),
        )
        .withColumn("wells_day", F.hll_sketch_estimate("sketch"))
        .withColumn(
            "wells_30d",
            F.hll_sketch_estimate(F.hll_union_agg("sketch").over(trailing_window)),
        )
        .drop("sketch")
    )
