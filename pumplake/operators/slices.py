"""Apply NumPy functions to time series in slices of bounded size.

Most series fit in a single slice. An oversized series is first aggregated to one row per timestamp, then split into
time ranges sized by its busiest day. Operators built on this module reconcile results across slice boundaries.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pumplake import settings
from pumplake.functions.clock import DAY, periods
from pumplake.functions.columns import finite
from pumplake.operators.joins import lookup_join
from pumplake.operators.reshape import sensor_names
from pumplake.sources.scratch import materialize

_ARROW_TYPES = {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}


@dataclass(frozen=True)
class Slice:
    """A time range of one series, with sorted ``(timestamps, values)`` arrays per column, omitting missing values.

    The slice owns the timestamps in ``[start, end)``. Both bounds are None if the series was not split.
    """

    start: int | None
    end: int | None
    columns: list[tuple[np.ndarray, np.ndarray]]

    @property
    def is_whole(self) -> bool:
        return self.start is None


def map_slices(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    columns: Sequence[str],
    func: Callable[[Slice], Iterable[Sequence]],
    fields: Mapping[str, str],
    *,
    per_instant: Literal["max", "avg"] = "max",
    margin: int = 0,
) -> DataFrame:
    """Apply ``func`` to the timestamped, finite values of each slice, returning the keys and ``fields``.

    ``func`` yields blocks in the format ``build_result_table`` expects. ``per_instant`` selects the aggregate for
    values that share a timestamp. Each slice of a split series extends ``margin`` microseconds into its neighbours.
    """
    value_columns = [f"v{index}" for index in range(len(columns))]
    timestamped = df.filter(F.col(time_column).isNotNull()).select(
        *keys,
        F.unix_micros(time_column),
        *[finite(column).cast("double") for column in columns],
    )
    sliced = _assign_slices(
        timestamped.toDF(*keys, "at", *value_columns),
        keys,
        value_columns,
        per_instant,
        margin,
    )

    def process_slice(key: tuple, table: pa.Table) -> pa.Table:
        *series_key, start, end = key
        table = table.sort_by("at")
        points = [
            _aggregate_per_instant(
                table["at"].to_numpy(), table[name].to_numpy(), per_instant
            )
            for name in value_columns
        ]
        return build_result_table(
            dict(zip(keys, series_key)),
            fields,
            func(Slice(start.as_py(), end.as_py(), points)),
        )

    return sliced.groupBy(*keys, "start", "end").applyInArrow(
        process_slice, build_result_schema(sliced, keys, fields)
    )


def build_result_schema(
    df: DataFrame, keys: Sequence[str], fields: Mapping[str, str]
) -> StructType:
    """Build a schema from the ``keys`` columns of ``df`` followed by ``fields`` (long, double or boolean)."""
    dtypes = {**{name: dict(df.dtypes)[name] for name in keys}, **fields}
    return StructType.fromDDL(
        ", ".join(f"`{name}` {dtype}" for name, dtype in dtypes.items())
    )


def build_result_table(
    key: Mapping[str, pa.Scalar], fields: Mapping[str, str], blocks: Iterable[Sequence]
) -> pa.Table:
    """Build the Arrow table for one group. Each block has one entry per field: an array, or a scalar to repeat."""
    chunks_by_field = [[] for _ in fields]
    for block in blocks:
        length = next((len(entry) for entry in block if hasattr(entry, "__len__")), 1)
        for chunks, entry, dtype in zip(
            chunks_by_field, block if length else (), fields.values()
        ):
            chunks.append(
                pa.array(
                    entry if hasattr(entry, "__len__") else np.full(length, entry),
                    _ARROW_TYPES[dtype],
                )
            )
    columns = [
        pa.chunked_array(chunks, _ARROW_TYPES[dtype])
        for chunks, dtype in zip(chunks_by_field, fields.values())
    ]
    key_columns = [pa.repeat(value, len(columns[0])) for value in key.values()]
    return pa.table([*key_columns, *columns], names=[*key, *fields]).combine_chunks()


def sensor_name(columns: Sequence[str]) -> Column:
    """Map the index in the ``column`` field to its sensor name, aliased as ``sensor``."""
    return sensor_names(columns)[F.col("column")].alias("sensor")


def _assign_slices(
    df: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    per_instant: str,
    margin: int,
) -> DataFrame:
    """Add slice ``start`` and ``end`` columns, replicating rows that fall within another slice's margin."""
    max_rows = settings.get_slice_rows(df.sparkSession)
    with_day = df.withColumn("day", periods(F.col("at"), DAY))
    series_sizes = (
        with_day.groupBy(*keys, "day")
        .agg(
            F.expr("count(*) AS size"),
            F.expr("approx_count_distinct(at, 0.25) AS instants"),
        )
        .groupBy(*keys)
        .agg(F.expr("sum(size) AS size"), F.expr("max(instants) AS busiest"))
    )
    width_sql = f"greatest(ceil({DAY} / busiest * {max_rows}), {margin}) AS width"
    oversized_series = materialize(
        series_sizes.filter(f"size > {max_rows}").selectExpr(*keys, width_sql),
        "crowded-series",
    )
    unsplit_exprs = [*df.columns, "bigint(null) AS start", "bigint(null) AS end"]
    if oversized_series.isEmpty():
        return df.selectExpr(*unsplit_exprs)

    with_width = lookup_join(
        with_day, oversized_series, keys, spread_by="day", how="left"
    )
    first_start, last_start = (
        f"{time_sql} - pmod({time_sql}, width)"
        for time_sql in (f"at - {margin}", f"at + {margin}")
    )
    return (
        with_width.filter("width IS NOT NULL")
        .groupBy(*keys, "at")
        .agg(
            F.max("width").alias("width"),
            *[F.expr(f"{per_instant}({name}) AS {name}") for name in value_columns],
        )
        .selectExpr(
            "*", f"explode(sequence({first_start}, {last_start}, width)) AS start"
        )
        .selectExpr(*df.columns, "start", "start + width AS end")
        .union(with_width.filter("width IS NULL").selectExpr(*unsplit_exprs))
    )


def _aggregate_per_instant(
    times: np.ndarray, values: np.ndarray, per_instant: str
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate time-sorted values to one per timestamp, treating NaN as missing."""
    is_present = ~np.isnan(values)
    times = times[is_present]
    values = values[is_present]
    group_starts = np.flatnonzero(np.diff(times, prepend=times[:1] - 1))
    if per_instant == "max":
        return times[group_starts], np.maximum.reduceat(values, group_starts)
    return times[group_starts], np.add.reduceat(values, group_starts) / np.diff(
        group_starts, append=len(times)
    )
