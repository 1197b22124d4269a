"""A lake table: a directory of zstd Parquet files registered in the catalog.

Each write stages its new files first and then writes a commit record listing the files to add and remove. A job that
fails before the commit leaves the table unchanged. If it fails afterwards, the next access to the table completes the
commit. Keyed writes rewrite only the files that contain the affected keys.

Removed files are kept under ``_changes`` for a retention policy to clean up. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pumplake.descriptions import describe_column, describe_table
from pumplake.functions.clock import DAY
from pumplake.functions.columns import named
from pumplake.operators.joins import with_join_hint, null_safe_join
from pumplake.operators.pruning import key_filter, in_time_ranges, stretches
from pumplake.operators.spreading import in_ranges
from pumplake.session import small_splits
from pumplake.sources import filesystem

# Target file size for compaction. Files of at least a quarter of this size are not compacted.
FILE_BYTES = 64 * 2**20

_COMMIT_FILE = "_switch.json"
_SCHEMA_FILE_PREFIX = "_schema-"


def cluster_by_day(time_col: str) -> str:
    """Return a SQL expression that clusters by day, for tables where writes mostly affect recent data."""
    return f"unix_micros({time_col}) div {DAY}"


@dataclass(eq=False)
class Table:
    """A table with the catalog name ``name``, stored in the directory ``path``.

    New rows with the same value of the SQL expression ``cluster_by`` are written to as few files as their size allows.
    ``origin`` is a read-only Parquet path that backs the table until its first write. ``options`` are passed to the
    Parquet writer. Pass ``arranged=True`` to a write method to skip the shuffle when the input is already clustered.
    """

    spark: SparkSession
    name: str
    path: str
    cluster_by: str | None = None
    origin: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    _known: tuple[str | None, StructType] | None = field(
        default=None, init=False, repr=False
    )
    _registered: tuple | None = field(default=None, init=False, repr=False)

    def exists(self) -> bool:
        return bool(
            self._schema_file()
            or self.origin
            or filesystem.entries(self.spark, self.path)
        )

    @property
    def schema(self) -> StructType:
        """The merged schema of all data files. Parquet footers are read only for externally written files."""
        schema_file = self._schema_file()
        if self._known is None or self._known[0] != schema_file:
            if schema_file:
                schema = StructType.fromJson(
                    json.loads(
                        filesystem.read_text(self.spark, f"{self.path}/{schema_file}")
                    )
                )
            else:
                schema = self.spark.read.parquet(
                    self._location(), mergeSchema=True, recursiveFileLookup=True
                ).schema
            self._known = schema_file, schema
        return self._known[1]

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            self._location(), recursiveFileLookup=True
        )

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match ``keys_df`` on all its columns. The first column is used to prune the scan."""
        return null_safe_join(
            self.read().filter(key_filter(keys_df)),
            keys_df,
            keys_df.columns,
            "left_semi",
        )

    def create(self, schema: str) -> "Table":
        """Create an empty table with the given DDL schema if it does not exist."""
        if not self.exists():
            null_row = F.lit(None).cast(StructType.fromDDL(schema))
            self.overwrite(
                self.spark.range(0).select(null_row.alias("row")).select("row.*")
            )
        return self

    def overwrite(self, df: DataFrame, arranged: bool = False) -> DataFrame:
        """Overwrite the table and return the stored rows. The schema is preserved even if ``df`` is empty."""
        self._change(df if arranged else self._clustered(df))
        return self.read()

    def create_or_replace(self, df: DataFrame, arranged: bool = False) -> DataFrame:
        """Overwrite the table, register it in the catalog and return the stored rows."""
        stored_df = self.overwrite(df, arranged)
        self.publish()
        return stored_df

    def append(self, df: DataFrame, arranged: bool = False) -> None:
        """Append rows with schema evolution: ``df`` may omit existing columns or add new ones."""
        self._rewrite(
            lambda stored_df: [],
            df,
            lambda old_df: _union_by_name(
                old_df, df if arranged else self._clustered(df)
            ),
        )

    def insert_missing(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Append the rows whose key is not in the table yet."""
        self.append(
            null_safe_join(df, self.read().select(*key_cols), key_cols, "left_anti")
            if self.exists()
            else df
        )

    def merge(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert ``df``, replacing the matching stored rows with ``merge_fn`` applied to their union with ``df``.

        ``df`` is evaluated several times. Merged rows and unchanged rows are written to separate files.
        """
        keys_df = df.select(*key_cols)

        def transform(old_df: DataFrame) -> DataFrame:
            merged_df = merge_fn(
                _union_by_name(
                    null_safe_join(old_df, keys_df, key_cols, "left_semi"), df
                )
            )
            return _union_by_name(
                null_safe_join(old_df, keys_df, key_cols, "left_anti"),
                self._clustered(merged_df),
            )

        self._rewrite(
            lambda stored_df: self._holders(
                stored_df.filter(key_filter(keys_df)), keys_df
            ),
            df,
            transform,
        )

    def regroup(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert like ``merge``, for a ``merge_fn`` that groups by ``key_cols`` and leaves unmatched rows unchanged.

        This avoids a join. Stored rows that pass the pruning filter on the first key column are unioned with ``df``
        and range-partitioned by key in a single shuffle. Those partitions also become the new files.
        """
        keys_df = df.select(key_cols[0])
        is_candidate = key_filter(keys_df)

        def transform(old_df: DataFrame) -> DataFrame:
            union_df = _union_by_name(old_df.filter(is_candidate), df)
            return _union_by_name(
                old_df.filter(~is_candidate.eqNullSafe(True)),
                merge_fn(in_ranges(union_df, union_df.count(), *key_cols)),
            )

        with small_splits(self.spark):
            self._rewrite(
                lambda stored_df: self._holders(
                    stored_df.filter(is_candidate), keys_df.distinct()
                ),
                df,
                transform,
            )

    def replace(
        self, delete_keys_df: DataFrame, df: DataFrame, arranged: bool = False
    ) -> None:
        """Delete the stored rows that match ``delete_keys_df`` on all its columns, and insert ``df``."""
        keys_df = with_join_hint(delete_keys_df) if self.exists() else delete_keys_df

        def transform(old_df: DataFrame) -> DataFrame:
            return _union_by_name(
                null_safe_join(old_df, keys_df, keys_df.columns, "left_anti"),
                df if arranged else self._clustered(df),
            )

        self._rewrite(
            lambda stored_df: self._holders(
                stored_df.filter(key_filter(delete_keys_df)), keys_df
            ),
            df,
            transform,
        )

    def replace_spans(
        self, spans_df: DataFrame, key_cols: Sequence[str], time_col: str, df: DataFrame
    ) -> None:
        """Delete the stored rows within each series' inclusive time range in ``spans_df``, and insert ``df``.

        ``spans_df`` is the output of ``compute_series_spans``, and ``df`` must already be clustered.
        """
        start = F.col("_span_first")
        end = F.col("_span_last")
        bounds_df = with_join_hint(spans_df.select(*key_cols, start, end))
        in_span = F.unix_micros(time_col).between(start, end)

        def find_files(stored_df: DataFrame) -> list[str]:
            pruned_df = stored_df.filter(
                in_time_ranges(F.col(time_col), stretches(spans_df, start, end))
            )
            file_keys_df = pruned_df.select(
                *key_cols, time_col, F.col("_metadata.file_name").alias("_file")
            )
            matched_df = null_safe_join(
                file_keys_df, bounds_df, key_cols, "left_semi", in_span
            )
            return [name for (name,) in matched_df.select("_file").distinct().collect()]

        self._rewrite(
            find_files,
            df,
            lambda old_df: _union_by_name(
                null_safe_join(old_df, bounds_df, key_cols, "left_anti", in_span), df
            ),
        )

    def compact(self) -> None:
        """Compact small files, preserving the write order of rows within each cluster."""
        small_files = (
            filesystem.list_small_files(self.spark, self.path, FILE_BYTES // 4)
            if self._schema_file()
            else {}
        )
        if len(small_files) < 2:
            return
        df = self._read_files(small_files)
        write_order = [
            F.col(f"_metadata.{name}")
            for name in ("file_modification_time", "file_name", "row_index")
        ]
        sort_cols = {
            f"_order{i}": column
            for i, column in enumerate([F.expr(self.cluster_by or "0"), *write_order])
        }
        compacted_df = df.withColumns(sort_cols).repartitionByRange(
            sum(small_files.values()) // FILE_BYTES + 1, *sort_cols
        )
        self._change(
            compacted_df.sortWithinPartitions(*sort_cols).drop(*sort_cols),
            list(small_files),
        )
        if self._registered:
            self.publish()

    def publish(self) -> None:
        """Register the directory as an external table with its current schema and comments. No data is copied."""
        catalog = self.spark.catalog
        location = self._location()
        short_name = self.name.rpartition(".")[2]
        if catalog.tableExists(self.name):
            if self._registered == (location, self.schema):
                return catalog.refreshTable(self.name)
            if catalog.getTable(self.name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{self.name} is not an external table; dropping it could delete its data."
                )
            self.spark.sql(f"DROP TABLE {self.name}")
        commented_schema = StructType(
            [
                _with_comment(column, describe_column(short_name, column))
                for column in self.schema
            ]
        )
        description = describe_table(short_name)
        catalog.createTable(
            self.name,
            location,
            "parquet",
            commented_schema,
            description,
            recursiveFileLookup="true",
        )
        self._registered = (location, self.schema)

    def published(self) -> DataFrame:
        """Update the catalog entry and read the table by name."""
        self.publish()
        return self.spark.table(self.name)

    def _schema_file(self) -> str | None:
        """Finish any pending commit and return the schema file name (None before the first write).

        Every table access goes through this method.
        """
        self._finish_switch()
        return next(
            iter(filesystem.entries(self.spark, self.path, _SCHEMA_FILE_PREFIX)), None
        )

    def _location(self) -> str:
        return self.path if self._schema_file() or self.origin is None else self.origin

    def _rewrite(
        self,
        find_files: Callable[[DataFrame], list[str]],
        df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the files that ``find_files`` selects from the stored rows, applying ``transform`` to their contents.

        All files are rewritten if they were written externally, or if ``df`` changes a column's type.
        """
        if not self.exists():
            return self._change(transform(df.limit(0)))
        stored_df = self.read()
        stored_types = dict(stored_df.dtypes)
        changed_types = {
            name: dtype
            for name, dtype in df.dtypes
            if stored_types.get(name, dtype) != dtype
        }
        if changed_types or not self._schema_file():
            return self._change(
                transform(
                    stored_df.withColumns(
                        {
                            name: named(name).cast(changed_types[name])
                            for name in changed_types
                        }
                    )
                )
            )
        affected_files = find_files(stored_df)
        self._change(
            transform(
                self._read_files(affected_files)
                if affected_files
                else stored_df.limit(0)
            ),
            affected_files,
        )

    def _read_files(self, file_names: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.path}/{name}" for name in file_names]
        )

    def _holders(self, stored_df: DataFrame, keys_df: DataFrame) -> list[str]:
        file_keys_df = stored_df.select(
            *keys_df.columns, F.col("_metadata.file_name").alias("_file")
        )
        matched_df = null_safe_join(
            file_keys_df.distinct(), keys_df, keys_df.columns, "left_semi"
        )
        return [name for (name,) in matched_df.select("_file").distinct().collect()]

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Cluster rows by ``cluster_by``. The rebalance hint coalesces small partitions and splits skewed ones."""
        if self.cluster_by is None:
            return df
        keyed_df = df.withColumn("_cluster", F.expr(self.cluster_by))
        return (
            keyed_df.hint("rebalance", "_cluster")
            .sortWithinPartitions("_cluster")
            .drop("_cluster")
        )

    def _change(
        self, df: DataFrame, removed_files: Sequence[str] | None = None
    ) -> None:
        """Commit ``df`` in place of ``removed_files`` (all files by default). ``df`` must have every table column."""
        spark = self.spark
        commit_id = uuid.uuid4().hex
        schema_file = self._schema_file()
        commit_dir = f"{self.path}/_changes/{commit_id}"
        df.write.options(compression="zstd", **self.options).parquet(f"{commit_dir}/in")
        filesystem.write_text(
            spark,
            f"{commit_dir}/in/{_SCHEMA_FILE_PREFIX}{commit_id}",
            df.schema.toNullable().json(),
        )
        removed_files = (
            filesystem.entries(spark, self.path)
            if removed_files is None
            else removed_files
        )
        commit = {
            "change": commit_id,
            "in": [
                *filesystem.entries(spark, f"{commit_dir}/in"),
                f"{_SCHEMA_FILE_PREFIX}{commit_id}",
            ],
            "out": [*removed_files, schema_file] if schema_file else removed_files,
        }
        filesystem.write_text(spark, f"{commit_dir}/{_COMMIT_FILE}", json.dumps(commit))
        filesystem.rename(
            spark, f"{commit_dir}/{_COMMIT_FILE}", f"{self.path}/{_COMMIT_FILE}"
        )
        self._finish_switch()

    def _finish_switch(self) -> None:
        """Complete the pending commit, if any. This is idempotent because file names are never reused."""
        commit_path = f"{self.path}/{_COMMIT_FILE}"
        if filesystem.exists(self.spark, commit_path):
            commit = json.loads(filesystem.read_text(self.spark, commit_path))
            commit_dir = f"{self.path}/_changes/{commit['change']}"
            filesystem.move_remaining(
                self.spark, commit["out"], self.path, f"{commit_dir}/out"
            )
            filesystem.move_remaining(
                self.spark, commit["in"], f"{commit_dir}/in", self.path
            )
            filesystem.rename(self.spark, commit_path, f"{commit_dir}/{_COMMIT_FILE}")


def _with_comment(column: StructField, comment: str | None) -> StructField:
    return StructField(
        column.name, column.dataType, metadata={"comment": comment} if comment else {}
    )


def _union_by_name(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    return left_df.unionByName(right_df, allowMissingColumns=True)
