"""Data lake layout: a root folder with one subfolder and one catalog schema per medallion layer."""

import uuid
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import SparkSession

from pumplake.schema import GOLD_COVERAGE, GOLD_DOCUMENTS, SILVER_READINGS, WELL
from pumplake.sources.filesystem import qualify_path
from pumplake.sources.scratch import new_scratch_path
from pumplake.sources.table import Table

LAYERS = ("bronze", "silver", "gold")

_REFRESHED_BY_WELL = (SILVER_READINGS, GOLD_COVERAGE, GOLD_DOCUMENTS)

# Spark reads up to 4096 rows of a row group per batch, and each document is tens of kilobytes of unique text.
LONG_TEXT_OPTIONS = {
    "parquet.block.row.count.limit": "256",
    "parquet.enable.dictionary#content": "false",
}


class Lake:
    """A data lake stored at ``root``. Folders and catalog schemas are created lazily.

    ``namespace`` is prefixed to the schema names so that multiple lakes can share a catalog. A ``refreshable``
    lake clusters its silver readings and gold tables by well: full builds need an extra shuffle, but
    replacing a well rewrites only one or two files. ``origins`` maps bronze tables to the Parquet paths that hold
    their initial data.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        namespace: str = "",
        refreshable: bool = False,
        origins: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.root = qualify_path(spark, str(root))
        self.namespace = namespace
        self._origins = {
            name: qualify_path(spark, path) for name, path in (origins or {}).items()
        }
        self._cluster_by = (
            dict.fromkeys(_REFRESHED_BY_WELL, WELL) if refreshable else {}
        )
        self._tables: dict[str, dict[str, Table]] = {}

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        *,
        refreshable: bool = False,
        origins: Mapping[str, str] | None = None,
    ) -> "Lake":
        """Create a temporary lake in the shared scratch folder, for work that must not modify a real lake."""
        namespace = f"scratch_{uuid.uuid4().hex[:12]}_"
        return cls(
            spark,
            new_scratch_path(spark, "lake"),
            namespace=namespace,
            refreshable=refreshable,
            origins=origins,
        )

    def create_schemas(self) -> None:
        """Create the bronze, silver and gold catalog schemas if they do not exist."""
        for layer in LAYERS:
            self._open_layer(layer)

    def bronze(self, name: str, cluster_by: str | None = None) -> Table:
        return self._table("bronze", name, cluster_by)

    def silver(self, name: str, cluster_by: str | None = None) -> Table:
        return self._table("silver", name, cluster_by)

    def gold(self, name: str, cluster_by: str | None = None) -> Table:
        return self._table("gold", name, cluster_by)

    def documents(self, name: str = GOLD_DOCUMENTS) -> Table:
        """Return a gold table with Parquet options tuned for long text in its ``content`` column."""
        return self._table("gold", name, None, LONG_TEXT_OPTIONS)

    def stream_folder(self, stream_name: str, subfolder: str) -> str:
        """Return the path where a stream writing to this lake stores its checkpoint or other state."""
        return f"{self.root}/streams/{stream_name}/{subfolder}"

    def stream_log(self, stream_name: str, subfolder: str) -> Table:
        """Return a table stored in the stream's folder, outside the catalog."""
        return Table(
            self.spark,
            name=f"{stream_name}/{subfolder}",
            path=self.stream_folder(stream_name, subfolder),
        )

    def model(self, name: str) -> str:
        """Return the storage path of a fitted model."""
        return f"{self.root}/models/{name}"

    def _table(
        self,
        layer: str,
        name: str,
        cluster_by: str | None,
        options: Mapping | None = None,
    ) -> Table:
        table = Table(
            self.spark,
            name=f"{self.namespace}{layer}.{name}",
            path=f"{self.root}/{layer}/{name}",
            cluster_by=cluster_by or self._cluster_by.get(name),
            origin=self._origins.get(name),
            options=options or {},
        )
        return self._open_layer(layer).setdefault(name, table)

    def _open_layer(self, layer: str) -> dict[str, Table]:
        if layer not in self._tables:
            schema_name = f"{self.namespace}{layer}"
            location = f"{self.root}/{layer}"
            if not self.spark.catalog.databaseExists(schema_name):
                escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {schema_name} LOCATION '{escaped_location}'"
                )
            elif (
                qualify_path(
                    self.spark,
                    unquote(self.spark.catalog.getDatabase(schema_name).locationUri),
                )
                != location
            ):
                raise ValueError(
                    f"The schema {schema_name} belongs to another lake; give this one its own namespace."
                )
        return self._tables.setdefault(layer, {})
