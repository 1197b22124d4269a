"""Entry points that run the engineering reports on a snapshot. Each takes ``(spark, data_dir)``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pumplake.analytics import (
    diagnosis,
    downtime,
    fleet,
    production,
    sensors,
    timeseries,
)
from pumplake.plans import silver
from pumplake.plans.attribution import RunPeriods
from pumplake.sources.lake import Lake
from pumplake.sources.scratch import materialize
from pumplake.sources.snapshot import SNAPSHOT_AS_OF, Snapshot


def sensor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw readings per well and sensor: null and non-finite counts, range, mean and standard deviation."""
    return sensors.profile_sensors(Snapshot(spark, data_dir).readings)


def sensor_flatlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stuck sensors, which the coverage check misses: one row per streak of 12 or more equal non-zero values."""
    return sensors.find_flatlines(Snapshot(spark, data_dir).readings)


def sensor_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect isolated spikes and gauge failures before interpolation propagates them.

    Returns one row per value more than six robust standard deviations from the median of its centered 11-point window.
    """
    return sensors.find_isolated_spikes(Snapshot(spark, data_dir).readings)


def sensor_normal_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the normal range per well and sensor while the pump is running, using iterative three-sigma clipping."""
    return sensors.compute_normal_ranges(Snapshot(spark, data_dir).readings)


def sensor_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the least-squares drift per day for each run and sensor while the pump is running, to indicate wear."""
    snapshot = Snapshot(spark, data_dir)
    return sensors.compute_sensor_trends(snapshot.readings, snapshot.runs)


def sensor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise sensor correlations for each well, to spot redundant or miswired gauges."""
    return sensors.compute_sensor_correlations(Snapshot(spark, data_dir).readings)


def resample_clock_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each well's readings in clock-aligned 10-minute buckets, including off-grid ones that silver discards."""
    return timeseries.compute_bucket_means(Snapshot(spark, data_dir).readings)


def interpolate_gap_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all wells onto a common 10-minute grid, so that they can be compared at the same timestamps.

    Values are interpolated by time, but never across an outage of more than an hour.
    """
    return timeseries.resample_readings(Snapshot(spark, data_dir).readings)


def rolling_sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 24-hour mean and maximum of current, pressure and temperature per well and timestamp."""
    return timeseries.compute_rolling_24h_stats(Snapshot(spark, data_dir).readings)


def speed_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each well's periods of steady pump speed, to recover unlogged setpoint changes."""
    return timeseries.find_steady_speed_periods(Snapshot(spark, data_dir).readings)


def trend_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample every temperature series for charts and archiving, staying within one degree of the original.

    Returns one row per point with a ``kept`` flag. The retained points are written to a gold table.
    """
    points = materialize(
        timeseries.downsample_sensor(Snapshot(spark, data_dir).readings), "thinned"
    )
    Lake.scratch(spark).gold("temperature_trend").create_or_replace(
        points.filter("kept").drop("kept")
    )
    return points


def daily_sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write statistics per run, local day and sensor with sufficient coverage to a gold table.

    This is the numeric counterpart of the text documents.
    """
    daily_stats = timeseries.compute_daily_stats(
        _build_silver_readings(Snapshot(spark, data_dir))
    )
    return Lake.scratch(spark).gold("daily_sensor_stats").create_or_replace(daily_stats)


def silver_readings_stop_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the silver readings that fall within a reported stoppage. Interpolation itself ignores stoppages."""
    snapshot = Snapshot(spark, data_dir)
    return diagnosis.flag_stopped_readings(
        _build_silver_readings(snapshot), snapshot.stoppages
    )


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find telemetry outages of over 30 minutes within a run, flagging those that overlap a reported stoppage."""
    snapshot = Snapshot(spark, data_dir)
    return diagnosis.find_telemetry_outages(
        snapshot.readings, snapshot.runs, snapshot.stoppages
    )


def unreported_stoppages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least 30 minutes in which a pump drew no current and no stoppage was reported."""
    snapshot = Snapshot(spark, data_dir)
    return diagnosis.find_unreported_stops(snapshot.readings, snapshot.stoppages)


def readings_before_stoppage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's last value and mean over the 24 hours before each stoppage, for root-cause analysis."""
    snapshot = Snapshot(spark, data_dir)
    return diagnosis.summarize_pre_stop_readings(snapshot.readings, snapshot.stoppages)


def pump_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the median of the old pump's last day with that of the new pump's first, per pump change and sensor."""
    snapshot = Snapshot(spark, data_dir)
    return diagnosis.compare_medians_around_pump_changes(
        snapshot.readings, snapshot.runs
    )


def stoppage_context_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up context for each unplanned stoppage: its run's documents for that day and the day before."""
    snapshot = Snapshot(spark, data_dir)
    run_periods = RunPeriods.of(snapshot.runs)
    readings = silver.RunSeries(snapshot.readings, run_periods).grid().interpolated()
    return diagnosis.get_stoppage_context_documents(
        readings, silver.stoppages_by_run(snapshot.stoppages, run_periods)
    )


def stoppage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each well's overlapping, adjacent and duplicate stoppage reports to avoid double-counting downtime."""
    return downtime.build_downtime_episodes(Snapshot(spark, data_dir).stoppages)


def daily_well_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each well's daily and cumulative production per local day from its irregularly spaced flow readings."""
    return production.compute_daily_volumes(Snapshot(spark, data_dir).readings)


def deferred_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the volume lost in each downtime episode from the well's prior flow rate, and rank episodes by it."""
    snapshot = Snapshot(spark, data_dir)
    return production.compute_deferred_volumes(snapshot.stoppages, snapshot.readings)


def monthly_well_availability(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_AS_OF
) -> DataFrame:
    """Write each well's monthly availability (uptime as a fraction of pump-installed time) to a gold table."""
    snapshot = Snapshot(spark, data_dir)
    availability = downtime.compute_monthly_availability(
        snapshot.runs, snapshot.stoppages, as_of
    )
    return (
        Lake.scratch(spark)
        .gold("monthly_well_availability")
        .create_or_replace(availability)
    )


def downtime_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each month's causes of reported downtime, with their cumulative share, to help prioritize fixes."""
    return downtime.rank_causes_by_month(Snapshot(spark, data_dir).stoppages)


def worst_wells_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten wells with the most unplanned downtime in each month."""
    return downtime.rank_wells_by_unplanned_downtime(
        Snapshot(spark, data_dir).stoppages
    )


def concurrent_stoppages_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the field's daily peak number of concurrently stopped wells, and when that peak was first reached."""
    return downtime.compute_daily_peak_stoppages(Snapshot(spark, data_dir).stoppages)


def active_fleet_by_day(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_AS_OF
) -> DataFrame:
    """Count wells with a pump, an installation or a removal, per day and pump brand."""
    return fleet.count_installed_pumps_by_day(Snapshot(spark, data_dir).runs, as_of)


def pump_reliability_rollup(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_AS_OF
) -> DataFrame:
    """Compute mean time between unplanned stops and mean time to restart per model, per brand and fleet-wide."""
    snapshot = Snapshot(spark, data_dir)
    return fleet.compute_reliability_metrics(snapshot.runs, snapshot.stoppages, as_of)


def pump_survival_curve(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_AS_OF
) -> DataFrame:
    """Estimate the Kaplan-Meier curve of run life for each pump brand. Pumps still installed are censored."""
    return fleet.estimate_survival_curves(Snapshot(spark, data_dir).runs, as_of)


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide operating envelopes: approximate 5th, 50th and 95th percentiles per pump model and sensor."""
    snapshot = Snapshot(spark, data_dir)
    return fleet.compute_operating_envelopes(snapshot.readings, snapshot.runs)


def approx_reporting_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct wells reporting each sensor, per day and over the trailing 30 days."""
    return fleet.reporting_wells(Snapshot(spark, data_dir).readings)


def _build_silver_readings(snapshot: Snapshot) -> DataFrame:
    return silver.interpolate_readings(snapshot.readings, snapshot.runs)
