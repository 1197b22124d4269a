"""Sensor health checks and statistics for each well, computed from raw readings."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumplake.functions.clock import DAY
from pumplake.functions.columns import finite, is_finite
from pumplake.operators.clipping import sigma_clip
from pumplake.operators.reshape import aggregate_sensors, sensor_names, to_long
from pumplake.operators.series import find_spikes, find_streaks
from pumplake.plans.attribution import RunPeriods
from pumplake.schema import RUN_KEY, TIME, WELL, sensor_columns

# Scales a median absolute deviation to the standard deviation of normally distributed noise.
MAD_TO_SIGMA = 1.4826


def filter_pump_running(readings: DataFrame) -> DataFrame:
    """Return the readings taken while the pump was running, meaning its current was finite and positive."""
    return readings.filter((F.col("corriente") > 0) & is_finite("corriente"))


def profile_sensors(readings: DataFrame) -> DataFrame:
    """Count null, non-finite and finite values per well and sensor, with summary statistics of the finite ones."""
    return aggregate_sensors(
        readings,
        [WELL],
        sensor_columns(readings),
        null_count="count(*) - count({value})",
        nonfinite_count="count({value}) - count({finite})",
        finite_count="count({finite})",
        min_value="min({finite})",
        max_value="max({finite})",
        mean_value="avg({finite})",
        stddev_value="if(count({finite}) > 1 AND min({finite}) = max({finite}), 0, stddev_samp({finite}))",
    )


def find_flatlines(readings: DataFrame, min_points: int = 12) -> DataFrame:
    """Find streaks in which a sensor repeats the same value. Zero is excluded because a stopped pump reads 0."""
    return find_streaks(
        readings, [WELL], TIME, sensor_columns(readings), min_points
    ).filter("valor != 0")


def find_isolated_spikes(
    readings: DataFrame, reach: int = 5, num_sigmas: float = 6
) -> DataFrame:
    """Find values more than ``num_sigmas`` robust standard deviations from the rolling median.

    The window extends ``reach`` points on either side of each value.
    """
    return find_spikes(
        readings,
        [WELL],
        TIME,
        sensor_columns(readings),
        reach,
        num_sigmas * MAD_TO_SIGMA,
    )


def compute_normal_ranges(readings: DataFrame, num_sigmas: float = 3) -> DataFrame:
    """Compute the normal range per well and sensor while the pump is running, removing outliers by sigma clipping."""
    values = to_long(
        filter_pump_running(readings), [WELL], sensor_columns(readings)
    ).filter(is_finite("valor"))
    return sigma_clip(values, [WELL, "sensor"], "valor", num_sigmas)


def compute_sensor_trends(readings: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the least-squares drift per day for each run and sensor while the pump is running.

    Time is measured from the run's first reading, since epoch time would lose several digits of precision on short
    runs.
    """
    run_periods = RunPeriods.of(runs)
    running_readings = run_periods.with_spans(run_periods.spans(readings)).assign(
        filter_pump_running(readings)
    )
    with_elapsed = running_readings.withColumn(
        "_elapsed", F.expr(f"unix_micros({TIME}) - _span_first")
    )
    return (
        to_long(with_elapsed, [*RUN_KEY, "_elapsed"], sensor_columns(readings))
        .filter(is_finite("valor"))
        .groupBy(*RUN_KEY, "sensor")
        .agg(
            F.count("*").alias("points"),
            F.avg("valor").alias("mean_value"),
            F.expr(
                f"if(min(valor) = max(valor), 0, regr_slope(valor, _elapsed) * {DAY}) AS slope_per_day"
            ),
            F.expr("min(_elapsed) < max(_elapsed) AS spans_time"),
        )
        .filter("spans_time")
        .drop("spans_time")
    )


def compute_sensor_correlations(readings: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each sensor pair per well, over the rows in which both values are finite.

    The correlation is null if either sensor is constant. Pairs are generated within each row and partially
    aggregated before the shuffle.
    """
    sensors = sensor_columns(readings)
    index_pairs = ", ".join(
        f"({a}, {b})" for a, b in combinations(range(len(sensors)), 2)
    )
    return (
        readings.select(
            WELL, F.array(*map(finite, sensors)).cast("array<double>").alias("values")
        )
        .selectExpr(
            "*", f"inline(cast(array({index_pairs}) AS array<struct<a int, b int>>))"
        )
        .selectExpr(WELL, "a", "b", "values[a] AS x", "values[b] AS y")
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy(WELL, "a", "b")
        .agg(
            F.count("*").alias("points"),
            F.expr("min(x) < max(x) AND min(y) < max(y) AS varies"),
            F.expr(
                "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)) AS ratio"
            ),
        )
        .filter("points >= 2")
        .select(
            WELL,
            F.get(sensor_names(sensors), "a").alias("sensor_a"),
            F.get(sensor_names(sensors), "b").alias("sensor_b"),
            "points",
            F.expr("if(varies, greatest(-1, least(1, ratio)), null) AS correlation"),
        )
    )
