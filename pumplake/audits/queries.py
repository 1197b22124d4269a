"""Audit queries that run on a snapshot. Each takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession

from pumplake.audits import keys, landing, readings, runs
from pumplake.plans.attribution import RunPeriods
from pumplake.plans.silver import RunSeries
from pumplake.schema import LEDGER, SILVER_CATALOG, SILVER_READINGS, SILVER_RUNS
from pumplake.sources.snapshot import Snapshot


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary key violations in the ledger and in the silver readings, catalog and runs tables.

    Returns one row per table and key value that is duplicated or contains a null. A clean table produces no rows.
    """
    snapshot = Snapshot(spark, data_dir)
    series = RunSeries(snapshot.readings, RunPeriods.of(snapshot.runs))
    return keys.find_key_violations(
        {
            LEDGER: snapshot.ledger,
            SILVER_READINGS: series.grid(sensors=[]).resampled(),
            SILVER_CATALOG: series.catalog(),
            SILVER_RUNS: snapshot.runs,
        }
    )


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file name in the ledger, bronze or the drop folder to find interrupted loads and pending files."""
    snapshot = Snapshot(spark, data_dir)
    bronze_tables = [snapshot.readings, snapshot.runs, snapshot.stoppages]
    return landing.reconcile_ledger(snapshot.ledger, bronze_tables, snapshot.deliveries)


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift before a load, with one row per readings delivery and unknown, added or dropped sensor."""
    snapshot = Snapshot(spark, data_dir)
    return landing.detect_schema_drift(snapshot.deliveries, snapshot.readings)


def landing_date_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells that would silently load as null per delivery and date column, and show the first one."""
    return landing.count_date_errors(Snapshot(spark, data_dir).deliveries)


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the timestamps added, removed or changed by re-delivered files, which the daily load silently skips."""
    snapshot = Snapshot(spark, data_dir)
    return landing.diff_redelivered_files(snapshot.deliveries, snapshot.readings)


def readings_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each well's bronze readings that are kept in silver or dropped by each filtering rule."""
    snapshot = Snapshot(spark, data_dir)
    return readings.count_readings_by_outcome(snapshot.readings, snapshot.runs)


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each well's duplicate timestamps, distinguishing exact duplicates from conflicting values."""
    return readings.find_duplicate_timestamps(Snapshot(spark, data_dir).readings)


def grid_phase_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how many timestamps each run's 10-minute grid keeps with how many the best-aligned grid would keep.

    The grid is anchored at the first reading, so a misaligned first reading makes silver drop most of the run.
    """
    snapshot = Snapshot(spark, data_dir)
    return readings.compare_grid_phases(snapshot.readings, snapshot.runs)


def sensor_coverage_measured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the measured, interpolated and missing silver values per run and sensor.

    Gold coverage counts interpolated values as valid, so a sensor can meet its threshold with very few measurements.
    """
    snapshot = Snapshot(spark, data_dir)
    return readings.compute_measured_coverage(snapshot.readings, snapshot.runs)


def stoppages_unassigned(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stoppages that silver drops because no run contains them, with the reason for each."""
    snapshot = Snapshot(spark, data_dir)
    return runs.find_unassigned_stoppages(snapshot.stoppages, snapshot.runs)


def run_interval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run record's state, overlap count and preceding idle time.

    Runs with no start or with an end before the start drop readings, and overlapping runs duplicate them.
    """
    return runs.audit_run_intervals(Snapshot(spark, data_dir).runs)
