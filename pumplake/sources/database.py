"""Read from and write to a SQL database over JDBC."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumplake.functions.columns import finite, is_finite, named
from pumplake.session import is_local

URL_SETTING = "spark.pumplake.jdbc.url"

BATCH_ROWS = 500

# Derby does not support NaN or infinity, so such values are stored as null and recorded as JSON in this column.
NON_FINITE = "non_finite"

_SQL_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE PRECISION"}


def sql_name(name: str) -> str:
    """Quote ``name`` as a standard SQL identifier."""
    return '"' + name.replace('"', '""') + '"'


@dataclass(frozen=True, eq=False)
class Database:
    """A PostgreSQL or Derby database. ``connections`` is the maximum number of concurrent connections per write.

    If an executor is lost after committing its rows, the retried task writes them again. Writes therefore go to a
    staging table, from which a single statement deduplicates them by key and inserts them into the target.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict)
    connections: int = 16

    def append(
        self,
        table: str,
        df: DataFrame,
        key_cols: Sequence[str],
        not_null_cols: Sequence[str] = (),
    ) -> None:
        """Append rows with unique keys, creating the table and its primary key if needed. Errors fail the job."""
        df = self._storable(df)
        columns_ddl = ", ".join(
            self._column(name, dtype, name in [*key_cols, *not_null_cols])
            for name, dtype in df.dtypes
        )
        target_table = sql_name(table)
        if not self._has_table(table):
            self.execute(
                f"CREATE TABLE {target_table} ({columns_ddl}, PRIMARY KEY ({_column_list_sql(key_cols)}))"
            )

        staging_table = sql_name(f"staging_{uuid.uuid4().hex}")
        self.execute(
            f'CREATE TABLE {staging_table} ({columns_ddl}, "_copy" VARCHAR(36))'
        )
        try:
            # Spark's built-in uuid() is seeded, so a retried task would generate the same values.
            self._write(
                staging_table,
                df.withColumn(
                    "_copy", F.expr("reflect('java.util.UUID', 'randomUUID')")
                ),
                key_cols,
            )
            self._copy_once(staging_table, target_table, df.columns, key_cols)
        finally:
            self.execute(f"DROP TABLE {staging_table}")

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return its result as a DataFrame."""
        return self.spark.read.jdbc(
            self.url, f"({sql}) AS answer", properties=dict(self.properties)
        )

    def greatest(self, table: str, column: str) -> int:
        """Return the maximum of an integer column, or 0 if the table is empty or does not exist."""
        if not self._has_table(table):
            return 0
        return (
            self.query(
                f'SELECT MAX({sql_name(column)}) AS "greatest" FROM {sql_name(table)}'
            ).first()[0]
            or 0
        )

    def execute(self, sql: str) -> None:
        """Execute a statement in its own transaction."""
        with _connect(self.spark, self.url, self.properties) as connection:
            with closing(connection.createStatement()) as statement:
                statement.executeUpdate(sql)

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _write(self, table: str, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Write one sorted key range per connection to avoid contention on index pages."""
        partitioned_df = df.repartitionByRange(
            self.connections, *key_cols
        ).sortWithinPartitions(*key_cols)
        partitioned_df.write.jdbc(
            self.url, table, "append", {**self.properties, "batchsize": str(BATCH_ROWS)}
        )

    def _copy_once(
        self,
        staging_table: str,
        target_table: str,
        columns: Sequence[str],
        key_cols: Sequence[str],
    ) -> None:
        """Atomically insert one staged row per key into the target. The index avoids a quadratic duplicate check."""
        join_condition = " AND ".join(
            f"twin.{name} = staged.{name}" for name in map(sql_name, key_cols)
        )
        self.execute(
            f"CREATE INDEX by_key_{uuid.uuid4().hex} ON {staging_table} ({_column_list_sql([*key_cols, '_copy'])})"
        )
        self.execute(
            f"""
            INSERT INTO {target_table} ({_column_list_sql(columns)})
            SELECT {_column_list_sql(columns)} FROM {staging_table} staged
            WHERE NOT EXISTS (SELECT 1 FROM {staging_table} twin WHERE {join_condition} AND twin."_copy" < staged."_copy")"""
        )

    def _storable(self, df: DataFrame) -> DataFrame:
        double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
        if not (self._is_derby and double_cols):
            return df
        non_finite_cols = [
            F.when(~is_finite(name), named(name)).alias(name) for name in double_cols
        ]
        non_finite_json = F.when(
            F.coalesce(*non_finite_cols).isNotNull(),
            F.to_json(F.struct(*non_finite_cols), {"ignoreNullFields": "true"}),
        )
        return df.withColumns(
            {
                **{name: finite(name) for name in double_cols},
                NON_FINITE: non_finite_json,
            }
        )

    def _column(self, name: str, dtype: str, required: bool) -> str:
        if dtype == "timestamp":
            sql_type = "TIMESTAMP" if self._is_derby else "TIMESTAMP WITH TIME ZONE"
        elif dtype == "string":
            sql_type = (
                "VARCHAR(1024)" if required else "CLOB" if self._is_derby else "TEXT"
            )
        else:
            sql_type = _SQL_TYPES[dtype]
        return f"{sql_name(name)} {sql_type}{' NOT NULL' if required else ''}"

    def _has_table(self, table: str) -> bool:
        with _connect(self.spark, self.url, self.properties) as connection:
            with closing(
                connection.getMetaData().getTables(
                    None, connection.getSchema(), table, None
                )
            ) as result_set:
                return result_set.next()


@contextmanager
def open_database(spark: SparkSession, url: str | None = None) -> Iterator[Database]:
    """Open the database at ``url``, falling back to the ``spark.pumplake.jdbc.url`` setting.

    If neither is set, a local session gets an embedded in-memory Derby database that is dropped on exit.
    This is meant for testing a load on one machine; a cluster needs a database that every executor can reach.
    """
    url = url or spark.conf.get(URL_SETTING, None)
    if url:
        yield Database(spark, url)
        return
    if not is_local(spark):
        raise ValueError(
            f"Executors cannot see an embedded database; set {URL_SETTING} to one that they all reach."
        )
    url = f"jdbc:derby:memory:lake{uuid.uuid4().hex}"
    embedded_db = Database(spark, f"{url};create=true", connections=4)
    try:
        # A large insert can escalate to a table lock, so let the other connections wait without timing out.
        embedded_db.execute(
            "CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('derby.locks.waitTimeout', '-1')"
        )
        yield embedded_db
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            _connect(spark, f"{url};drop=true", {})


def _column_list_sql(names: Sequence[str]) -> str:
    return ", ".join(map(sql_name, names))


def _connect(spark: SparkSession, url: str, properties: Mapping[str, str]) -> closing:
    """Open a raw JDBC connection, since Spark's writer cannot declare a primary key or execute statements."""
    java = spark._jvm.java
    java_properties = java.util.Properties()
    for name, value in properties.items():
        java_properties.setProperty(name, value)
    return closing(java.sql.DriverManager.getConnection(url, java_properties))
