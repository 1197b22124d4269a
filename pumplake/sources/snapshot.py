"""A read-only export of the bronze layer and the drop folder: one folder with a ``<name>.parquet`` per table.

A lake's bronze folder, where each table is a subfolder without the suffix, can be read in the same way.
"""

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pumplake.schema import LEDGER, READINGS, RUNS, STOPPAGES
from pumplake.sources.deliveries import read_deliveries
from pumplake.sources.filesystem import exists
from pumplake.sources.lake import Lake
from pumplake.sources.table import Table

# Default as-of timestamp for reports on a snapshot.
SNAPSHOT_AS_OF = datetime(2023, 9, 1, tzinfo=timezone.utc)

DELIVERIES = "landing_files"
LEGACY_READINGS = "legacy_readings"


class Snapshot:
    """Read-only access to the tables in ``folder``, each loaded lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        table_path = f"{self.folder}/{table}"
        return table_path if exists(self.spark, table_path) else f"{table_path}.parquet"

    def read(self, table: str) -> DataFrame:
        path = self.path(table)
        return (
            self.spark.read.parquet(path)
            if path.endswith(".parquet")
            else Table(self.spark, table, path).read()
        )

    def branch(
        self,
        tables: Sequence[str] = (READINGS, RUNS, STOPPAGES, LEDGER),
        refreshable: bool = False,
    ) -> Lake:
        """Create a scratch lake whose bronze layer is a copy-on-write clone of the given tables."""
        return Lake.scratch(
            self.spark,
            refreshable=refreshable,
            origins={name: self.path(name) for name in tables},
        )

    @property
    def drop_folder(self) -> str:
        return self.path(DELIVERIES)

    @cached_property
    def readings(self) -> DataFrame:
        return self.read(READINGS)

    @cached_property
    def runs(self) -> DataFrame:
        return self.read(RUNS)

    @cached_property
    def stoppages(self) -> DataFrame:
        return self.read(STOPPAGES)

    @cached_property
    def ledger(self) -> DataFrame:
        return self.read(LEDGER)

    @cached_property
    def deliveries(self) -> DataFrame:
        return read_deliveries(self.spark, self.drop_folder)

    @cached_property
    def legacy_readings(self) -> DataFrame:
        return self.read(LEGACY_READINGS)
