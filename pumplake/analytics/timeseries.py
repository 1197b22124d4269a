"""Time series aggregations and resampling of sensor readings, as alternatives to the silver grid."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumplake.functions.clock import DAY, HOUR, local_day, floor_timestamp
from pumplake.functions.columns import finite, named
from pumplake.operators.curves import resample_to_grid, segment_by_level, downsample
from pumplake.operators.grid import GRID_STEP
from pumplake.operators.reshape import aggregate_sensors
from pumplake.operators.rolling import trailing_stats
from pumplake.operators.spreading import spread
from pumplake.plans.gold import MIN_VALID_RATIO, valid_share
from pumplake.schema import FIELD_ZONE, RUN_KEY, TIME, WELL, sensor_columns

KEY_SENSORS = ["corriente", "presion", "temperatura"]


def compute_bucket_means(readings: DataFrame, step: int = GRID_STEP) -> DataFrame:
    """Average finite sensor values per well and epoch-aligned time bucket. Empty buckets are not filled."""
    sensors = sensor_columns(readings)
    bucket = floor_timestamp(TIME, step).alias("_bucket")
    bucketed_df = readings.filter(F.col(TIME).isNotNull()).select(
        WELL, bucket, *map(named, sensors)
    )
    return (
        spread(bucketed_df, readings.count(), WELL, "_bucket")
        .groupBy(WELL, "_bucket")
        .agg(
            F.count("*").alias("row_count"),
            *[F.avg(finite(sensor)).alias(sensor) for sensor in sensors]
        )
        .withColumnRenamed("_bucket", "bucket_start")
    )


def resample_readings(
    readings: DataFrame, step: int = GRID_STEP, max_gap: int = HOUR
) -> DataFrame:
    """Resample all wells to a shared time grid, interpolating by time only across gaps of up to ``max_gap``."""
    return resample_to_grid(
        readings, [WELL], TIME, sensor_columns(readings), step, max_gap
    )


def compute_rolling_24h_stats(
    readings: DataFrame, sensors: Sequence[str] = tuple(KEY_SENSORS)
) -> DataFrame:
    """Compute the trailing 24-hour mean and maximum of ``sensors`` for each well and timestamp."""
    return trailing_stats(readings, [WELL], TIME, sensors, DAY)


def aggregate_by_hour(readings: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute the given aggregates per well and UTC hour (``hour_start``)."""
    return (
        readings.filter(F.col(TIME).isNotNull())
        .groupBy(WELL, floor_timestamp(TIME, HOUR).alias("hour_start"))
        .agg(*[agg_expr.alias(name) for name, agg_expr in aggregates.items()])
    )


def find_steady_speed_periods(
    readings: DataFrame, min_hours: int = 3, min_gain: float = 2.0
) -> DataFrame:
    """Find each well's periods of steady drive frequency by segmenting its hourly medians."""
    hourly_df = aggregate_by_hour(
        readings.filter(finite("frecuencia") > 0), speed=F.median("frecuencia")
    )
    segments_df = segment_by_level(
        hourly_df, [WELL], "hour_start", "speed", min_hours, min_gain
    )
    return segments_df.toDF(WELL, "first_hour", "last_hour", "hours", "mean_frecuencia")


def downsample_sensor(
    readings: DataFrame, sensor: str = "temperatura", tolerance: float = 1.0
) -> DataFrame:
    """Return one sensor's time series per well, with ``kept`` flagging the points needed to plot it."""
    return downsample(readings, [WELL], TIME, sensor, tolerance)


def aggregate_covered_days(
    silver_df: DataFrame,
    zone: str = FIELD_ZONE,
    threshold: float = MIN_VALID_RATIO,
    **measures: str
) -> DataFrame:
    """Compute ``measures``, ``day_rows`` and ``day_valid`` per run, local day and sensor that meets gold coverage.

    Run-level coverage is summed from the daily counts, one row per day, so the silver rows are scanned only once.
    """
    with_day_df = silver_df.withColumn("_day", local_day(TIME, zone))
    count_exprs = {"day_rows": "count(*)", "day_valid": "count({value})"}
    run_window = Window.partitionBy(*RUN_KEY, "sensor")
    return (
        aggregate_sensors(
            with_day_df,
            [*RUN_KEY, "_day"],
            sensor_columns(silver_df),
            **measures,
            **count_exprs
        )
        .withColumn(
            "_share",
            valid_share(
                F.sum("day_valid").over(run_window), F.sum("day_rows").over(run_window)
            ),
        )
        .filter(F.col("_share") >= threshold)
        .drop("_share")
        .withColumnRenamed("_day", "fecha")
    )


def compute_daily_stats(silver_df: DataFrame, zone: str = FIELD_ZONE) -> DataFrame:
    """Compute summary statistics of finite silver values per run, local day and sensor with sufficient coverage."""
    stats_df = aggregate_covered_days(
        silver_df,
        zone,
        value_count="count({finite})",
        min_value="min({finite})",
        max_value="max({finite})",
        mean_value="avg({finite})",
        median_value="median({finite})",
    )
    return stats_df.filter("value_count > 0").drop("day_rows", "day_valid")
