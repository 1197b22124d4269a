"""Scratch storage for intermediate results that must survive executor loss.

Results are written under the shared folder set by ``spark.checkpoint.dir``. Lazily evaluated DataFrames may still
read them after a job has returned, so cleanup is left to that folder's retention policy.
"""

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from pumplake.session import is_local


@cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="pumplake-")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that every executor can access."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        root = _get_local_root()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, prefix: str, read_session: SparkSession | None = None, **options: str
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, truncating lineage and freezing nondeterministic values.

    ``read_session`` reads the table and defaults to the session of ``df``. ``options`` are passed to the writer.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.options(**options).parquet(path)
    return (read_session or df.sparkSession).read.schema(df.schema).parquet(path)
