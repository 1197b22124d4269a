"""Helpers for idempotent micro-batch writes to lake tables."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pumplake.session import create_small_df
from pumplake.sources.lake import Lake
from pumplake.sources.scratch import materialize
from pumplake.sources.table import Table

BATCH_COLUMN = "_batch"

# Number of micro-batches between small-file compactions.
COMPACT_EVERY = 32


def for_each_batch(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` with each micro-batch and its ID, checkpointing to the lake."""
    checkpoint_path = lake.stream_folder(name, "checkpoint")
    return (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(process_batch)
    )


def compact_if_due(batch_id: int, *tables: Table) -> None:
    """Compact the tables every ``COMPACT_EVERY`` batches. Call this before reading them, as it replaces their files."""
    if batch_id and batch_id % COMPACT_EVERY == 0:
        for table in tables:
            table.compact()


def write_batch_log(
    lake: Lake, stream_name: str, part: str, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Write a micro-batch to a stream's log table, replacing rows from any earlier attempt at the same batch.

    Returns the full log, with each row's batch ID in ``_batch``.
    """
    log_table = lake.stream_log(stream_name, part)
    tagged_df = batch_df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
    compact_if_due(batch_id, log_table)
    if (
        log_table.exists()
        and not log_table.read().filter(F.col(BATCH_COLUMN) == batch_id).isEmpty()
    ):
        log_table.replace(
            create_small_df(lake.spark, [(batch_id,)], f"{BATCH_COLUMN} long"),
            tagged_df,
        )
    else:
        log_table.append(tagged_df)
    return log_table.read()


def upsert_totals(
    table: Table,
    increments_df: DataFrame,
    batch_id: int,
    key: Sequence[str],
    sums: Sequence[str],
    extremes: Sequence[Column] = (),
    derived: Mapping[str, Column] | None = None,
) -> None:
    """Add a micro-batch's ``sums`` columns to the stored running totals for each key.

    Each row records the last batch ID applied to it, so a retried batch is not counted twice. ``extremes`` are
    additional idempotent aggregates, such as min and max, and ``derived`` columns are computed from the updated
    totals. The first column of ``key`` should be the table's clustering column.
    """
    compact_if_due(batch_id, table)
    sum_exprs = [
        F.expr(
            f"coalesce(max(if({BATCH_COLUMN} = {batch_id}, {name}, null)), sum({name})) AS {name}"
        )
        for name in sums
    ]
    batch_id_expr = F.expr(
        f"max(coalesce({BATCH_COLUMN}, {batch_id})) AS {BATCH_COLUMN}"
    )
    updates_df = materialize(increments_df, "increments", table.spark).selectExpr(
        "*", f"bigint(null) AS {BATCH_COLUMN}"
    )
    group_cols = [name for name in increments_df.columns if name in key]
    agg_exprs = [*sum_exprs, *extremes, batch_id_expr]
    table.regroup(
        updates_df,
        key,
        lambda df: df.groupBy(*group_cols).agg(*agg_exprs).withColumns(derived or {}),
    )
    table.publish()
