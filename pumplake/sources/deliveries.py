"""Read deliveries (files that arrive in the drop folder) and extract metadata from their names.

A delivery is a row of ``delivery_id``, ``file_name``, ``arrived_at`` and ``csv_text``. In a bronze load, a file that
is too large for one task has a ``large_path`` instead of its contents.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from pumplake import settings
from pumplake.functions.clock import OPEN_END_MICROS
from pumplake.schema import (
    FIELD_NAME,
    READINGS,
    RUN_END,
    RUN_NUMBER,
    RUN_START,
    RUNS,
    STOP_END,
    STOP_START,
    STOPPAGES,
    TIME,
    WELL,
)
from pumplake.session import create_small_df
from pumplake.sources.filesystem import list_empty_files, qualify_path

DELIVERY_SCHEMA = (
    "delivery_id long, file_name string, arrived_at timestamp_ltz, csv_text string"
)

LARGE_PATH = "large_path"


@dataclass(frozen=True)
class FileFamily:
    """The file name prefix, schema and target table of one type of CSV export.

    ``dates`` maps the required date headers to their column names, with the primary time column first.
    ``attributes`` maps the other expected headers to their types. ``extra_type`` is the type of any undeclared
    columns; if it is None, their types are inferred from the data.
    """

    table: str
    prefix: str
    dates: Mapping[str, str]
    attributes: Mapping[str, str]
    extra_type: str | None
    allows_t: bool

    @property
    def time_column(self) -> str:
        return next(iter(self.dates.values()))

    @property
    def declared(self) -> list[str]:
        return [*self.dates, *self.attributes]


READING_FILES = FileFamily(
    READINGS, "", {"timestamp": TIME}, {}, extra_type="double", allows_t=False
)
RUN_FILES = FileFamily(
    RUNS,
    "BEC_",
    {RUN_START: RUN_START, RUN_END: RUN_END},
    {
        RUN_NUMBER: "bigint",
        "modelo_bomba": "string",
        "marca_bomba": "string",
        "modelo_motor": "string",
    },
    extra_type=None,
    allows_t=True,
)
STOPPAGE_FILES = FileFamily(
    STOPPAGES,
    "Eventos_",
    {"fecha_paro": STOP_START, "fecha_reinicio": STOP_END},
    {
        "categoria_principal": "string",
        "categoria_secundaria": "string",
        "comentario": "string",
    },
    extra_type=None,
    allows_t=True,
)
FILE_FAMILIES = (READING_FILES, RUN_FILES, STOPPAGE_FILES)


def _name_pattern(prefix: str, field: str, well_pattern: str) -> str:
    return rf"(?s)\A{prefix}{re.escape(field)}-({well_pattern})_all\.csv\z"


def table_of(file_name: Column, field: str = FIELD_NAME) -> Column:
    """Return the target bronze table for a file name, or null for unrecognized files and files in subfolders."""
    return F.coalesce(
        *[
            F.when(
                file_name.rlike(_name_pattern(family.prefix, field, "[^/]*")),
                family.table,
            )
            for family in FILE_FAMILIES
        ]
    )


def well_of(file_name: Column, field: str = FIELD_NAME) -> Column:
    """Extract the well ID from a file name, preserving leading zeros. Return null if the name is invalid."""
    prefix_pattern = "(?:" + "|".join(family.prefix for family in FILE_FAMILIES) + ")"
    return F.nullif(
        F.regexp_extract(file_name, _name_pattern(prefix_pattern, field, "[0-9]+"), 1),
        F.lit(""),
    )


def identify_deliveries(deliveries: DataFrame, field: str = FIELD_NAME) -> DataFrame:
    """Add the ``bronze_table`` and ``pozo`` columns, derived from each delivery's file name."""
    file_name = F.col("file_name")
    return deliveries.withColumns(
        {"bronze_table": table_of(file_name, field), WELL: well_of(file_name, field)}
    )


def arrival_order() -> Column:
    """Return a sort key that orders deliveries by arrival time, breaking ties by ``delivery_id``."""
    return F.struct("arrived_at", "delivery_id")


def get_latest_delivery_ids(deliveries: DataFrame) -> DataFrame:
    """Return the latest ``delivery_id`` for each ``file_name`` without reading file contents."""
    return deliveries.groupBy("file_name").agg(
        F.max(arrival_order())["delivery_id"].alias("delivery_id")
    )


def is_table(drop_folder: str) -> bool:
    """Return whether the path is a Parquet table of deliveries rather than a folder of raw files."""
    return drop_folder.rstrip("/").endswith(".parquet")


def read_deliveries(
    spark: SparkSession, drop_folder: str, *, large_by_path: bool = False
) -> DataFrame:
    """Read deliveries from a folder or table. Files starting with a dot or underscore are skipped as incomplete.

    With ``large_by_path``, a folder's large files are returned by path so the bronze load can read them in chunks.
    """
    if is_table(drop_folder):
        return spark.read.schema(DELIVERY_SCHEMA).parquet(drop_folder)
    deliveries = _to_deliveries(
        _load_files(spark.read, drop_folder, large_by_path), drop_folder
    )
    return with_empty_files(deliveries, drop_folder)


def with_empty_files(deliveries: DataFrame, drop_folder: str) -> DataFrame:
    """Add the folder's zero-byte files. Spark's readers skip them, but they must be reported as invalid."""
    if is_table(drop_folder):
        return deliveries
    spark = deliveries.sparkSession
    listing_df = create_small_df(
        spark, list_empty_files(spark, drop_folder), "path string, millis long"
    )
    visible_df = listing_df.filter("path NOT RLIKE '/[._][^/]*$'")
    empty_files_df = visible_df.selectExpr(
        "path", "timestamp_millis(millis) AS arrived_at", "'' AS csv_text"
    )
    return deliveries.unionByName(
        _to_deliveries(empty_files_df, drop_folder), allowMissingColumns=True
    )


def stream_deliveries(spark: SparkSession, drop_folder: str) -> DataFrame:
    """Stream deliveries for a bronze load. Files must arrive atomically, since each path is read only once."""
    if is_table(drop_folder):
        return spark.readStream.schema(DELIVERY_SCHEMA).parquet(drop_folder)
    reader = spark.readStream.schema(
        "path string, modificationTime timestamp_ltz, length long, content binary"
    )
    return _to_deliveries(
        _load_files(reader, drop_folder, large_by_path=True), drop_folder
    )


def prune_old_contents(deliveries: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Null out ``csv_text`` for deliveries that arrived before the earliest one in ``selected_df``.

    Those files are listed but never read, so a daily load does not rescan the folder's history.
    """
    (cutoff_micros,) = selected_df.agg(
        F.coalesce(F.min(F.unix_micros("arrived_at")), F.lit(OPEN_END_MICROS))
    ).first()
    is_recent = F.col("arrived_at") >= F.timestamp_micros(F.lit(cutoff_micros))
    older_df = deliveries.filter(~is_recent).drop("csv_text")
    return deliveries.filter(is_recent).unionByName(older_df, allowMissingColumns=True)


def _load_files(
    reader: DataFrameReader | DataStreamReader, folder: str, large_by_path: bool
) -> DataFrame:
    files_df = (
        reader.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    )
    metadata_cols = ["path", "_metadata.file_modification_time AS arrived_at"]
    if not large_by_path:
        return files_df.selectExpr(*metadata_cols, "string(content) AS csv_text")
    is_large = F.col("length") > settings.get_whole_file_bytes(files_df.sparkSession)
    small_files_df = files_df.filter(~is_large).selectExpr(
        *metadata_cols, "string(content) AS csv_text", f"string(null) AS {LARGE_PATH}"
    )
    return small_files_df.union(
        files_df.filter(is_large).selectExpr(*metadata_cols, "null", "path")
    )


def _to_deliveries(files_df: DataFrame, folder: str) -> DataFrame:
    file_name = F.substr(
        "path", F.lit(len(qualify_path(files_df.sparkSession, folder)) + 2)
    ).alias("file_name")
    return files_df.select(
        F.xxhash64("path", "arrived_at").alias("delivery_id"), file_name, "*"
    ).drop("path")
