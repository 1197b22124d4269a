"""Incremental refresh: after files are reloaded, recompute only the affected wells.

A well's silver and gold rows depend only on that well's bronze rows, so the result matches a full rebuild.
A refresh keeps the existing table's sensor columns; new sensors are added by the next full build. In a lake
that is not ``refreshable`` the result is the same, but a well's rows span many more files that must be rewritten.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumplake.functions.columns import named
from pumplake.operators.joins import with_join_hint
from pumplake.plans import bronze, gold, silver
from pumplake.schema import (
    FIELD_NAME,
    FIELD_ZONE,
    GOLD_COVERAGE,
    READINGS,
    RUN_KEY,
    RUNS,
    SILVER_READINGS,
    STOPPAGES,
    TIME,
    WELL,
    sensor_columns,
)
from pumplake.session import run_concurrently
from pumplake.sources.deliveries import FILE_FAMILIES, FileFamily
from pumplake.sources.lake import Lake
from pumplake.sources.scratch import materialize
from pumplake.sources.table import Table

DOCUMENT_CHANGES = "document_changes"


def reload_wells(
    lake: Lake,
    deliveries: DataFrame,
    field_name: str = FIELD_NAME,
    families: Sequence[FileFamily] = FILE_FAMILIES,
) -> DataFrame:
    """Reload the delivered files of ``families`` into bronze and return the distinct affected wells.

    ``has_file`` is false for a well whose only change is the deletion of rows loaded from another well's file.
    """
    triaged_df = bronze.triage(
        deliveries,
        bronze.ledger(lake).read(),
        families=families,
        reload=True,
        field=field_name,
    )
    staged = bronze.stage(triaged_df)
    loaded_files = bronze.loaded_files(staged).withColumnRenamed(
        "file_name", "source_file"
    )

    affected_wells = loaded_files.select(WELL, F.lit(True).alias("has_file"))
    for table in filter(
        Table.exists, [lake.bronze(family.table) for family in families]
    ):
        affected_wells = affected_wells.union(
            table.read_matching(loaded_files.select("source_file")).select(
                WELL, F.lit(False)
            )
        )
    wells = materialize(
        affected_wells.groupBy(WELL).agg(F.bool_or("has_file").alias("has_file")),
        "reloaded-wells",
    )

    bronze.write_rows(lake, staged, families)
    bronze.record(lake, staged)
    return wells


def recompute_readings(
    lake: Lake, wells: DataFrame, sensors: Sequence[str]
) -> DataFrame:
    """Recompute the silver readings of ``wells`` from the current bronze tables, clustered by well."""
    well_keys = with_join_hint(wells.select(WELL))
    readings, runs = run_concurrently(
        lake.spark,
        lambda name: lake.bronze(name).read_matching(well_keys),
        [READINGS, RUNS],
    )
    return materialize(
        silver.interpolate_readings(readings, runs, sensors, by_well=True), "recomputed"
    )


def refresh_readings(lake: Lake, wells: DataFrame) -> DataFrame:
    """Replace the silver readings of ``wells`` and return the new rows. Runs that no longer qualify are removed."""
    table = lake.silver(SILVER_READINGS)
    readings = recompute_readings(lake, wells, sensor_columns(table.read()))
    _replace_and_publish(table, wells.select(WELL), readings, arranged=True)
    return readings


def refresh_silver(lake: Lake, wells: DataFrame, as_of: datetime) -> DataFrame:
    """Replace the rows of ``wells`` in all five silver tables, and return their new silver readings."""
    wells, sensors = wells.select(WELL), sensor_columns(
        lake.silver(SILVER_READINGS).read()
    )
    readings, runs, stoppages = (
        lake.bronze(name).read_matching(wells) for name in (READINGS, RUNS, STOPPAGES)
    )
    silver_dfs = silver.compute_tables(
        readings.select(WELL, TIME, *map(named, sensors)), runs, stoppages, as_of
    )
    silver_dfs[SILVER_READINGS] = materialize(silver_dfs[SILVER_READINGS], "recomputed")
    run_concurrently(
        lake.spark,
        lambda name: _replace_and_publish(lake.silver(name), wells, silver_dfs[name]),
        silver_dfs,
    )
    return silver_dfs[SILVER_READINGS]


def merge_documents(
    lake: Lake,
    wells: DataFrame,
    readings: DataFrame,
    time_zone: str = FIELD_ZONE,
    threshold: float = gold.MIN_VALID_RATIO,
) -> DataFrame:
    """Rebuild the gold rows of ``wells`` from their silver ``readings``, merging the documents by ID.

    Returns the stored change table for a search index: one row per inserted, updated or deleted document, with
    its ``action``, new ``content`` and previous line count (``old_lines``).
    """
    wells = wells.select(WELL)
    documents_table = lake.documents()
    coverage = materialize(gold.sensor_coverage(readings, threshold), "coverage")
    diff_df = document_changes(
        documents_table.read_matching(with_join_hint(wells)),
        gold.build_daily_documents(readings, coverage, time_zone),
    )
    changes = lake.documents(DOCUMENT_CHANGES).create_or_replace(diff_df)
    upserts = changes.filter("action != 'delete'").select(
        "id", "content", *RUN_KEY, "fecha"
    )
    replacements = [
        (lake.gold(GOLD_COVERAGE), wells, coverage),
        (documents_table, changes.select(WELL, "id"), upserts),
    ]
    run_concurrently(
        lake.spark, lambda replacement: _replace_and_publish(*replacement), replacements
    )
    return changes


def document_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare old and new documents and return an 'insert', 'update' or 'delete' action per changed ID.

    Old content is hashed, so only its digests are joined to the new documents. Deletes are detected by key alone.
    """
    join_keys = ["id", *RUN_KEY, "fecha"]
    digest = F.sha2("content", 256)
    digests = old_df.select(
        *join_keys,
        digest.alias("old_digest"),
        gold.line_count("content").alias("old_lines")
    )
    old_digests = materialize(digests, "digests")
    upsert_candidates = new_df.join(with_join_hint(old_digests), join_keys, "left")
    deletes = old_digests.join(new_df.select(*join_keys), join_keys, "left_anti")
    action = F.when(F.col("old_digest").isNull(), "insert").when(
        F.col("content").isNull(), "delete"
    )
    return (
        upsert_candidates.unionByName(deletes, allowMissingColumns=True)
        .filter(~F.col("old_digest").eqNullSafe(digest))
        .select(
            *join_keys,
            action.otherwise("update").alias("action"),
            "content",
            "old_lines"
        )
    )


def _replace_and_publish(
    table: Table, stale_keys: DataFrame, new_df: DataFrame, arranged: bool = False
) -> None:
    table.replace(stale_keys, new_df, arranged)
    table.publish()
