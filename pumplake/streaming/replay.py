"""Replay stored tables through a streaming job, to backfill its tables or test checkpoint recovery."""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pumplake.sources.scratch import new_scratch_path


def catch_up(writer: DataStreamWriter) -> None:
    """Resume a stream from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def split_into_batches(df: DataFrame, time_col: str, count: int = 3) -> list[DataFrame]:
    """Split ``df`` into ``count`` batches of roughly equal size, ordered by ``time_col`` with nulls first."""
    quantiles = [i / count for i in range(1, count)]
    (cutoffs,) = df.agg(
        F.percentile_approx(F.unix_micros(time_col), quantiles, 100)
    ).first()
    after_cutoff = [
        F.col(time_col) > F.timestamp_micros(F.lit(cutoff))
        for cutoff in cutoffs or [0] * len(quantiles)
    ]
    middle_filters = [
        after_lower & ~after_upper
        for after_lower, after_upper in pairwise(after_cutoff)
    ]
    return [
        df.filter(condition)
        for condition in [
            F.col(time_col).isNull() | ~after_cutoff[0],
            *middle_filters,
            after_cutoff[-1],
        ]
    ]


def out_of_order(df: DataFrame, count: int = 3) -> list[DataFrame]:
    """Split ``df`` into ``count`` batches by row hash, so that most rows arrive out of order."""
    return [
        df.filter(F.pmod(F.xxhash64("*"), F.lit(count)) == bucket)
        for bucket in range(count)
    ]


def replay(job: Callable[..., DataStreamWriter], *inputs: Sequence[DataFrame]) -> None:
    """Write each input's batches as files, running ``job`` on the input streams to completion after every batch.

    The stream is restarted each time, so state carries over only through its checkpoint and its tables.
    """
    spark = inputs[0][0].sparkSession
    input_dirs = [new_scratch_path(spark, "inbox") for _ in inputs]
    writer = None
    for batches in zip(*inputs, strict=True):
        for df, input_dir in zip(batches, input_dirs):
            df.write.mode("append").parquet(input_dir)
        if writer is None:
            streams = [
                spark.readStream.schema(df.schema).parquet(input_dir)
                for df, input_dir in zip(batches, input_dirs)
            ]
            writer = job(*streams)
        catch_up(writer)
