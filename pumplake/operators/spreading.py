"""Repartition by row count, so that per-task memory does not grow with the table.

Spark sizes tasks by compressed bytes, and readings compress to very few. It also partially aggregates before a
shuffle, which for nearly unique keys holds a whole input split in memory without reducing it. Grouping by a superset
of the partition keys given here runs after the repartition instead, and needs no further shuffle.
"""

from pyspark.sql import DataFrame, SparkSession

from pumplake import settings


def spread(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """Hash-partition about ``size`` rows by ``keys``. Input that fits in one task is returned unchanged."""
    spark = rows.sparkSession
    return (
        rows.repartition(_get_task_count(spark, size), *keys)
        if size > settings.get_task_rows(spark)
        else rows
    )


def in_ranges(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """Range-partition about ``size`` rows evenly by ``keys``. Sampling the range bounds costs an extra scan."""
    return rows.repartitionByRange(_get_task_count(rows.sparkSession, size), *keys)


def _get_task_count(spark: SparkSession, size: int) -> int:
    """Return the task count for ``size`` rows, using tasks as small as a tenth of the row limit to fill idle cores."""
    max_task_rows = settings.get_task_rows(spark)
    return max(
        size // max_task_rows + 1,
        min(10 * size // max_task_rows, spark.sparkContext.defaultParallelism),
    )
