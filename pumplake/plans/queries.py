"""Entry points for running lake jobs on a snapshot. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write use a new scratch lake and read their result back from it. The snapshot is never modified.
"""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pumplake.functions.clock import SECOND, periods
from pumplake.functions.columns import finite, named
from pumplake.operators.joins import lookup_join
from pumplake.operators.reshape import to_long
from pumplake.plans import (
    current_runs,
    dictionary,
    gold,
    lakehouse,
    legacy,
    refresh,
    silver,
)
from pumplake.plans.attribution import RunPeriods
from pumplake.schema import (
    FIELD_ZONE,
    GOLD_COVERAGE,
    GOLD_DOCUMENTS,
    LEDGER,
    RUN_COLUMNS,
    RUN_KEY,
    RUNS,
    SILVER_CATALOG,
    SILVER_READINGS,
    SILVER_RUNS,
    SILVER_STOPPAGES,
    SILVER_WELLS,
    STANDARD_SENSORS,
    STOP_END,
    STOP_START,
    STOPPAGES,
    TIME,
    WELL,
    sensor_columns,
)
from pumplake.session import run_concurrently
from pumplake.sources.database import open_database
from pumplake.sources.deliveries import (
    FILE_FAMILIES,
    READING_FILES,
    RUN_FILES,
    STOPPAGE_FILES,
    FileFamily,
    identify_deliveries,
)
from pumplake.sources.lake import Lake
from pumplake.sources.scratch import materialize
from pumplake.sources.snapshot import SNAPSHOT_AS_OF, Snapshot


def scan_file_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the deliveries in the drop folder with the bronze table and well parsed from each file name.

    Both are null for an unrecognized file name. File contents are not read.
    """
    return identify_deliveries(Snapshot(spark, data_dir).deliveries).drop("csv_text")


def lakehouse_end_to_end(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_AS_OF,
    zone: str = FIELD_ZONE,
) -> DataFrame:
    """Build bronze, silver and gold from the drop folder, run the data tests, and return one row per document."""
    report = lakehouse.run(
        Lake.scratch(spark), Snapshot(spark, data_dir).drop_folder, as_of, zone
    )
    return report.documents.select(
        "id",
        *RUN_KEY,
        "fecha",
        gold.line_count("content").alias("line_count"),
        "content",
    )


def silver_build(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_AS_OF
) -> DataFrame:
    """Rebuild and publish all five silver tables, and return row and distinct run counts per table and well."""
    tables = silver.build(Snapshot(spark, data_dir).branch(), as_of)
    wells_table_counts = tables.pop(SILVER_WELLS).select(
        F.lit(SILVER_WELLS), WELL, F.lit(1), "cantidad_equipos"
    )
    run_key_dfs = [
        df.select(F.lit(name).alias("silver_table"), *RUN_KEY)
        for name, df in tables.items()
    ]
    counts_per_run = (
        reduce(DataFrame.union, run_key_dfs).groupBy("silver_table", *RUN_KEY).count()
    )
    counts_per_well = counts_per_run.groupBy("silver_table", WELL).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("run_count")
    )
    return counts_per_well.union(wells_table_counts)


def silver_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each pump run's readings to a 10-minute grid anchored at its first reading, and interpolate gaps.

    Off-grid readings, readings outside any run and runs with a single reading are dropped.
    """
    return _write_silver_readings(Lake.scratch(spark), Snapshot(spark, data_dir))


def resample_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver grid before interpolation. Grid points without a reading have null sensor values."""
    return _build_run_series(Snapshot(spark, data_dir)).grid().resampled()


def silver_runs(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_AS_OF
) -> DataFrame:
    """Return each pump installation with its status, which is 'activo' unless it ended by ``as_of``."""
    runs = silver.runs_with_status(Snapshot(spark, data_dir).runs, as_of)
    return Lake.scratch(spark).silver(SILVER_RUNS).create_or_replace(runs)


def silver_stoppages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stoppages with their published column names, one row for each run that fully contains the stoppage."""
    stoppages = _stoppages_by_run(Snapshot(spark, data_dir))
    return Lake.scratch(spark).silver(SILVER_STOPPAGES).create_or_replace(stoppages)


def silver_wells(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_AS_OF
) -> DataFrame:
    """Return one row per well with the dates and status of its latest run and its total pump count."""
    wells = silver.summarize_wells(Snapshot(spark, data_dir).runs, as_of)
    return Lake.scratch(spark).silver(SILVER_WELLS).create_or_replace(wells)


def silver_sensor_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every sensor in the readings table for each run that has silver readings."""
    catalog = _build_run_series(Snapshot(spark, data_dir)).catalog()
    return Lake.scratch(spark).silver(SILVER_CATALOG).create_or_replace(catalog)


def silver_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the delivered files and recompute silver readings for the affected wells only.

    Returns one row per run in the resulting table, with its row count, time range, mean temperature and
    whether it was refreshed.
    """
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.branch(refreshable=True)
    affected_wells, _ = run_concurrently(
        spark,
        lambda step: step(lake, snapshot),
        [_reload_bronze, _write_silver_readings],
    )
    refresh.refresh_readings(lake, affected_wells)
    run_stats = (
        lake.silver(SILVER_READINGS)
        .published()
        .groupBy(*RUN_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.min(TIME).alias("first_ts"),
            F.max(TIME).alias("last_ts"),
            F.avg(finite("temperatura")).alias("temperatura_mean"),
        )
    )
    return run_stats.join(
        affected_wells.withColumnRenamed("has_file", "refreshed"), WELL, "left"
    ).fillna({"refreshed": False})


def sensor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unfiltered non-null ratio of silver values per run and sensor, to help choose a threshold."""
    return gold.column_coverage(_interpolate_readings(Snapshot(spark, data_dir)))


def gold_sensor_coverage(
    spark: SparkSession, data_dir: str, threshold: float = gold.MIN_VALID_RATIO
) -> DataFrame:
    """Return each run's sensors whose non-null ratio after interpolation meets ``threshold`` (90% by default)."""
    coverage = gold.sensor_coverage(
        _interpolate_readings(Snapshot(spark, data_dir)), threshold
    )
    return Lake.scratch(spark).gold(GOLD_COVERAGE).create_or_replace(coverage)


def covered_readings(
    spark: SparkSession, data_dir: str, threshold: float = gold.MIN_VALID_RATIO
) -> DataFrame:
    """Return the numeric values used in documents: one row per silver value of a sensor that meets ``threshold``."""
    lake = Lake.scratch(spark)
    readings = _write_silver_readings(lake, Snapshot(spark, data_dir))
    coverage = lake.gold(GOLD_COVERAGE).overwrite(
        gold.sensor_coverage(readings, threshold)
    )
    return gold.covered_readings(readings, coverage)


def gold_document_chunks(
    spark: SparkSession, data_dir: str, zone: str = FIELD_ZONE
) -> DataFrame:
    """Build one search document per pump run and local day from the sensors that meet the coverage threshold."""
    return store_documents(Lake.scratch(spark), Snapshot(spark, data_dir), zone)


def gold_build_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold coverage and documents tables from silver, test them, and return one row per test."""
    lake = Lake.scratch(spark)
    _write_silver_readings(lake, Snapshot(spark, data_dir))
    return gold.build(lake)


def gold_documents_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the delivered files, rebuild the affected wells' documents and merge them into the gold table.

    Returns one row per old or new document with its search index action: 'insert', 'update', 'delete' or 'keep'.
    """
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.branch(refreshable=True)
    affected_wells, _ = run_concurrently(
        spark, lambda step: step(lake, snapshot), [_reload_bronze, store_documents]
    )
    readings = refresh.recompute_readings(
        lake, affected_wells, sensor_columns(snapshot.readings)
    )
    changes = refresh.merge_documents(lake, affected_wells, readings)

    join_keys = ["id", *RUN_KEY, "fecha"]
    merged_df = (
        lake.documents()
        .published()
        .select(*join_keys, gold.line_count("content").alias("new_lines"))
    )
    return merged_df.join(changes.drop("content"), join_keys, "full").selectExpr(
        *join_keys,
        "coalesce(action, 'keep') AS action",
        "if(action IS NULL, new_lines, old_lines) AS old_lines",
        "new_lines",
    )


def readings_in_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each raw reading to its run, adding the pump model and run age.

    No resampling is applied, so the off-grid and high-frequency readings that silver drops are retained.
    """
    snapshot = Snapshot(spark, data_dir)
    run_readings = RunPeriods.of(snapshot.runs, ["modelo_bomba"]).pair(
        snapshot.readings
    )
    run_age = periods(F.unix_micros(TIME) - F.col("_start"), SECOND)
    sensors = map(named, sensor_columns(snapshot.readings))
    return run_readings.select(
        *RUN_KEY, "modelo_bomba", TIME, run_age.alias("run_age_seconds"), *sensors
    )


def readings_long_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot silver readings to one row per sensor value, including nulls, for tools that need a fixed schema."""
    readings = _interpolate_readings(Snapshot(spark, data_dir))
    return to_long(readings, [*RUN_KEY, TIME], sensor_columns(readings))


def readings_json_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export bronze readings in the legacy store's format: lineage columns plus a JSON payload."""
    envelopes = legacy.to_envelopes(Snapshot(spark, data_dir).readings)
    return Lake.scratch(spark).bronze(legacy.ENVELOPES).create_or_replace(envelopes)


def legacy_readings_migrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy store's JSON readings to typed columns and quarantine invalid rows.

    Returns each legacy row with its status and, if 'ok', its standard sensor values and a count of other sensors.
    """
    parsed_df = legacy.migrate(
        Lake.scratch(spark), Snapshot(spark, data_dir).legacy_readings
    )
    other_sensor_count = F.array_size(
        F.array_except(F.map_keys("sensors"), F.lit(STANDARD_SENSORS))
    )
    return parsed_df.select(
        "id_ingestion",
        WELL,
        "status",
        TIME,
        *_standard_sensor_values(),
        other_sensor_count.alias("other_sensors"),
    )


def legacy_readings_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill bronze with the latest version of each reading that exists only in the legacy store.

    Returns one row per inserted reading, with its version count before deduplication.
    """
    snapshot = Snapshot(spark, data_dir)
    inserted_df = legacy.backfill(snapshot.branch(), snapshot.legacy_readings)
    return inserted_df.select(
        WELL, TIME, "id_ingestion", "versions", *_standard_sensor_values()
    )


def runs_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all delivered runs files and return each numbered run's current row with its latest delivery ID."""
    snapshot = Snapshot(spark, data_dir)
    lake = Lake.scratch(spark)
    current_runs.initialize(lake, snapshot.runs)
    current_runs.apply_deliveries(lake, snapshot.deliveries)
    return (
        current_runs.get_current_runs_table(lake)
        .read()
        .select(*RUN_COLUMNS, "delivery_id")
    )


def lake_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the silver readings and both gold tables, and build a data dictionary from their catalog metadata.

    Returns one row per column with its type, description, data tests, table row count and null count.
    """
    lake = Lake.scratch(spark)
    gold.write_tables(lake, _write_silver_readings(lake, Snapshot(spark, data_dir)))
    tables = [
        ("silver", SILVER_READINGS),
        ("gold", GOLD_COVERAGE),
        ("gold", GOLD_DOCUMENTS),
    ]
    return dictionary.build_data_dictionary(lake, tables)


def store_documents(
    lake: Lake, snapshot: Snapshot, zone: str = FIELD_ZONE
) -> DataFrame:
    """Build both gold tables from ``snapshot``, write them to ``lake`` and return the documents."""
    readings = materialize(
        _interpolate_readings(snapshot), "silver-readings", compression="zstd"
    )
    _, documents = gold.write_tables(lake, readings, zone)
    return documents


def _build_run_series(snapshot: Snapshot) -> silver.RunSeries:
    return silver.RunSeries(snapshot.readings, RunPeriods.of(snapshot.runs))


def _interpolate_readings(snapshot: Snapshot) -> DataFrame:
    return silver.interpolate_readings(snapshot.readings, snapshot.runs)


def _stoppages_by_run(snapshot: Snapshot) -> DataFrame:
    return silver.stoppages_by_run(snapshot.stoppages, RunPeriods.of(snapshot.runs))


def _write_silver_readings(lake: Lake, snapshot: Snapshot) -> DataFrame:
    table = lake.silver(SILVER_READINGS)
    is_clustered_by_well = table.cluster_by == WELL
    readings = silver.interpolate_readings(
        snapshot.readings, snapshot.runs, by_well=is_clustered_by_well
    )
    return table.create_or_replace(readings, arranged=is_clustered_by_well)


def _reload_bronze(lake: Lake, snapshot: Snapshot) -> DataFrame:
    return refresh.reload_wells(
        lake, snapshot.deliveries, families=[READING_FILES, RUN_FILES]
    )


def _standard_sensor_values() -> list[Column]:
    return legacy.sensor_values({name: name for name in STANDARD_SENSORS})
