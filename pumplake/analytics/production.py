"""Produced and deferred volumes per well. Flow readings are rates in volume per 24 hours."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumplake.analytics.downtime import merge_stoppages
from pumplake.functions.clock import DAY, HOUR, SECOND
from pumplake.functions.columns import finite
from pumplake.operators.intervals import split_by_day
from pumplake.operators.joins import interval_join
from pumplake.operators.running import with_running_totals, totals_as_of
from pumplake.schema import FIELD_ZONE, TIME, WELL
from pumplake.sources.scratch import materialize


def compute_daily_volumes(
    readings: DataFrame, timezone: str = FIELD_ZONE, max_gap_micros: int = DAY
) -> DataFrame:
    """Compute each well's volume, covered and flowing hours, and cumulative volume per local day.

    The mean rate at each timestamp is carried forward to the well's next timestamp. Gaps longer than
    ``max_gap_micros`` are excluded.
    """
    rates = (
        _select_flow_rates(readings)
        .filter("rate >= 0")
        .groupBy(WELL, "at")
        .agg(F.avg("rate").alias("rate"))
    )
    negated_ts = -F.col("at")
    with_next_ts = with_running_totals(
        rates, [WELL], negated_ts, maxima={"next": negated_ts}, inclusive=False
    )
    intervals = with_next_ts.selectExpr(
        WELL, "rate", "at AS start", "-next AS end"
    ).filter(f"end - start <= {max_gap_micros}")
    daily_volumes = (
        split_by_day(intervals, timezone, "fecha")
        .groupBy(WELL, "fecha")
        .agg(
            F.expr(f"sum(end - start) / {HOUR} AS covered_hours"),
            F.expr(f"sum(if(rate > 0, end - start, 0)) / {HOUR} AS flowing_hours"),
            F.expr(f"sum(rate * ((end - start) / {DAY})) AS volume"),
        )
    )
    return daily_volumes.withColumn(
        "cumulative_volume",
        F.sum("volume").over(Window.partitionBy(WELL).orderBy("fecha")),
    )


def compute_deferred_volumes(stoppages: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute the volume lost in each downtime episode, and its rank across all wells.

    The baseline rate is the median positive flow over the 24 hours up to the well's last positive flow reading before
    the episode. If there is no such reading, the rate, volume and rank are null.
    """
    positive_rates = _select_flow_rates(readings).filter("rate > 0")
    episodes = materialize(merge_stoppages(stoppages), "episodes")
    with_rate_ts = totals_as_of(
        episodes,
        positive_rates,
        [WELL],
        F.col("start") - 1,
        F.col("at"),
        maxima={"rate_at": F.col("at")},
    )
    with_rate_ts = materialize(with_rate_ts, "anchored-episodes")

    window_ends = with_rate_ts.select(WELL, "rate_at").distinct()
    rate_at = F.col("rate_at")
    window_rates = interval_join(
        positive_rates, window_ends, [WELL], F.col("at"), rate_at - DAY, rate_at
    )
    baseline_rates = window_rates.groupBy(WELL, "rate_at").agg(
        F.median("rate").alias("rate_before")
    )
    loss = F.expr(f"rate_before * ((end - start) / {SECOND})")
    with_loss = materialize(
        with_rate_ts.join(baseline_rates, [WELL, "rate_at"], "left").withColumn(
            "loss", loss
        ),
        "rated-episodes",
    )

    # Count losses in log-scale buckets about 1% wide, so the fleet-wide ranking needs no global sort.
    loss_bucket = -F.floor(100 * F.least(F.log1p("loss"), F.lit(1000)))
    loss_counts = with_loss.filter("loss IS NOT NULL").groupBy("loss").count()
    running_sums = {"greater": F.col("count")}
    ranked = with_running_totals(
        loss_counts,
        [],
        loss_bucket,
        sums=running_sums,
        ties=[F.desc("loss")],
        inclusive=False,
        width=1,
    )
    return with_loss.join(ranked.select("loss", "greater"), "loss", "left").selectExpr(
        WELL,
        "timestamp_micros(start) AS episode_start",
        "timestamp_micros(end) AS episode_end",
        "unplanned",
        f"(end - start) / {HOUR} AS hours",
        "timestamp_micros(rate_at) AS rate_ts",
        "rate_before",
        "rate_before * hours / 24 AS deferred_volume",
        "greater + 1 AS volume_rank",
    )


def _select_flow_rates(readings: DataFrame) -> DataFrame:
    return readings.select(
        WELL, F.unix_micros(TIME).alias("at"), finite("caudal").alias("rate")
    ).dropna()
