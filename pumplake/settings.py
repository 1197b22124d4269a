"""Size thresholds at which operators switch to their large-scale plans, read from the session configuration.

These settings only affect performance, never results.
"""

from pyspark.sql import SparkSession

SLICE_ROWS = "spark.pumplake.sliceRows"
TASK_ROWS = "spark.pumplake.taskRows"
BROADCAST_BYTES = "spark.pumplake.broadcastBytes"
WHOLE_FILE_BYTES = "spark.pumplake.wholeFileBytes"


def get_slice_rows(spark: SparkSession) -> int:
    """Return the maximum rows of one series per task. A larger series is treated as skewed and split into slices."""
    return int(spark.conf.get(SLICE_ROWS, "200000"))


def get_task_rows(spark: SparkSession) -> int:
    """Return the target rows per sort or aggregation task. Larger inputs get more tasks rather than larger ones."""
    return int(spark.conf.get(TASK_ROWS, "500000"))


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum uncompressed size of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 2**20)))


def get_whole_file_bytes(spark: SparkSession) -> int:
    """Return the maximum size of a drop folder file parsed by a single task. Larger files are split across tasks."""
    return int(spark.conf.get(WHOLE_FILE_BYTES, str(64 * 2**20)))
