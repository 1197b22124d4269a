"""Helpers for creating a Spark session and sharing it between independent jobs."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# These settings only affect performance, never results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# An input split of this size holds about a million rows of numeric data.
SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "12m",
    "spark.sql.files.openCostInBytes": "1m",
}

_splits_lock = threading.Lock()
_splits_ref_counts: Counter[SparkSession] = Counter()
_splits_exit_stacks: dict[SparkSession, ExitStack] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("pumplake").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where every task runs in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows. Using Arrow embeds them in the query plan, so no Python worker is needed."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily read files in small input splits. Safe to use from multiple threads at once."""
    with _splits_lock:
        if not _splits_ref_counts[spark]:
            _splits_exit_stacks.setdefault(spark, ExitStack()).enter_context(
                overriding(spark, SMALL_SPLIT_SETTINGS)
            )
        _splits_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _splits_lock:
            _splits_ref_counts[spark] -= 1
            if not _splits_ref_counts[spark]:
                del _splits_ref_counts[spark]
                _splits_exit_stacks.pop(spark).close()


def run_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Call ``func`` on a few items, one thread each, so that small Spark jobs do not queue behind large ones.

    Results are returned in the order of ``items``. Exceptions propagate only after all calls have finished.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
