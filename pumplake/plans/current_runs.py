"""Maintain one current row per pump run by upserting every delivered runs file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumplake.schema import (
    FIELD_NAME,
    RUN_COLUMNS,
    RUN_END,
    RUN_KEY,
    RUN_NUMBER,
    RUN_START,
    WELL,
)
from pumplake.sources.csv_files import parse_valid_files, parse_typed_records
from pumplake.sources.deliveries import RUN_FILES
from pumplake.sources.lake import Lake
from pumplake.sources.scratch import materialize
from pumplake.sources.table import Table

CURRENT_RUNS = "equipos_actuales"
UNNUMBERED_RUNS = "equipos_sin_numero"

# Lineage columns that determine the latest version of a row, in sort order. Null for rows loaded from bronze.
VERSION_COLUMNS = {
    "arrived_at": "timestamp_ltz",
    "delivery_id": "long",
    "record": "int",
}

_BRONZE_DEDUP_ORDER = [
    RUN_START,
    RUN_END,
    "modelo_bomba",
    "marca_bomba",
    "modelo_motor",
]


def get_current_runs_table(lake: Lake) -> Table:
    return lake.silver(CURRENT_RUNS, WELL)


def initialize(lake: Lake, runs: DataFrame) -> None:
    """Initialize the current runs table from bronze, keeping the row with the latest start for each run.

    Rows with a null run number are written to a separate table.
    """
    versioned_df = runs.select(
        *RUN_COLUMNS,
        *[
            F.lit(None).cast(dtype).alias(name)
            for name, dtype in VERSION_COLUMNS.items()
        ]
    )
    get_current_runs_table(lake).overwrite(
        _deduplicate_runs(versioned_df, _BRONZE_DEDUP_ORDER)
    )
    lake.silver(UNNUMBERED_RUNS).overwrite(
        versioned_df.filter(F.col(RUN_NUMBER).isNull())
    )


def apply_deliveries(
    lake: Lake, deliveries: DataFrame, field_name: str = FIELD_NAME
) -> None:
    """Upsert the records of all valid runs files, keeping the latest record for each run by arrival order.

    Rows are versioned, so replaying old deliveries never overwrites newer data.
    """
    valid_files = parse_valid_files(deliveries, [RUN_FILES], field_name)
    typed_df = parse_typed_records(
        valid_files, RUN_FILES, [WELL, "arrived_at", "delivery_id"]
    ).withColumnRenamed("_record", "record")
    records = materialize(
        typed_df.select(*RUN_COLUMNS, *VERSION_COLUMNS), "run-records"
    )
    get_current_runs_table(lake).merge(
        records, RUN_KEY, lambda df: _deduplicate_runs(df, list(VERSION_COLUMNS))
    )
    lake.silver(UNNUMBERED_RUNS).insert_missing(
        records.filter(F.col(RUN_NUMBER).isNull()), ["delivery_id", "record"]
    )
    get_current_runs_table(lake).publish()


def _deduplicate_runs(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    latest_row = F.max_by(F.struct(*df.columns), F.struct(*order_by))
    return (
        df.filter(F.col(RUN_NUMBER).isNotNull())
        .groupBy(*RUN_KEY)
        .agg(latest_row.alias("row"))
        .select("row.*")
    )
