"""Time series pattern detection: gaps, sessions, streaks and spikes."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumplake.functions.clock import OPEN_END_MICROS, elapsed_micros, periods
from pumplake.operators.slices import (
    Slice,
    map_slices,
    build_result_schema,
    build_result_table,
    sensor_name,
)
from pumplake.sources.scratch import materialize


def _aggregate_by_period(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    period_micros: int,
    *aggregates: Column
) -> DataFrame:
    """Return one row per key and non-empty period, with ``first_ts``, ``last_ts`` and ``previous_ts``.

    A gap of ``period_micros`` cannot fit inside a period, so the window can run over periods instead of rows. Its
    size is then bounded by the time span, regardless of the key's sampling rate.
    """
    per_period = (
        df.filter(F.col(time_column).isNotNull())
        .groupBy(
            *keys, periods(F.unix_micros(time_column), period_micros).alias("_cell")
        )
        .agg(
            F.min(time_column).alias("first_ts"),
            F.max(time_column).alias("last_ts"),
            *aggregates
        )
    )
    return per_period.withColumn(
        "previous_ts", F.lag("last_ts").over(Window.partitionBy(*keys).orderBy("_cell"))
    )


def find_gaps(
    df: DataFrame, keys: Sequence[str], time_column: str, threshold_micros: int
) -> DataFrame:
    """Return ``gap_start`` and ``gap_end`` for consecutive timestamps more than ``threshold_micros`` apart."""
    return (
        _aggregate_by_period(df, keys, time_column, threshold_micros)
        .filter(elapsed_micros("previous_ts", "first_ts") > threshold_micros)
        .select(
            *keys,
            F.col("previous_ts").alias("gap_start"),
            F.col("first_ts").alias("gap_end")
        )
    )


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    value_column: str,
    timeout_micros: int,
) -> DataFrame:
    """Group consecutive rows less than ``timeout_micros`` apart into sessions.

    Returns ``first_ts``, ``last_ts``, ``points`` and ``peak`` for each session.
    """
    is_new_session = F.coalesce(
        elapsed_micros("previous_ts", "first_ts") >= timeout_micros, F.lit(True)
    ).cast("int")
    return (
        _aggregate_by_period(
            df,
            keys,
            time_column,
            timeout_micros,
            F.count("*").alias("points"),
            F.max(value_column).alias("peak"),
        )
        .withColumn(
            "_session",
            F.sum(is_new_session).over(Window.partitionBy(*keys).orderBy("_cell")),
        )
        .groupBy(*keys, "_session")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("points").alias("points"),
            F.max("peak").alias("peak"),
        )
        .drop("_session")
    )


def find_streaks(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    columns: Sequence[str],
    min_points: int,
    max_gap: int = OPEN_END_MICROS,
) -> DataFrame:
    """Find maximal streaks of equal values, returning ``sensor``, ``first_ts``, ``last_ts``, ``points`` and ``valor``.

    A point is the maximum finite value at a timestamp. A gap of more than ``max_gap`` microseconds ends a streak.
    Each slice emits its streaks of at least ``min_points`` plus its first and last, which are then merged per key.
    """
    fields = {
        **dict.fromkeys(["column", "first_at", "last_at", "points"], "long"),
        "valor": "double",
        **dict.fromkeys(["is_first", "is_last"], "boolean"),
    }
    find_in_slice = partial(_find_slice_streaks, min_points=min_points, max_gap=max_gap)
    slice_streaks = map_slices(df, keys, time_column, columns, find_in_slice, fields)

    window = Window.partitionBy(*keys, "column", "_home").orderBy("first_at")
    is_continuation = (
        F.col("is_first")
        & (F.lag("valor").over(window) == F.col("valor"))
        & (F.col("first_at") - F.lag("last_at").over(window) <= max_gap)
    )
    return (
        slice_streaks.withColumn(
            "_home", F.expr("if(is_first OR is_last, null, first_at)")
        )
        .withColumn("_opens", F.when(is_continuation, 0).otherwise(1))
        .withColumn("_streak", F.sum("_opens").over(window))
        .groupBy(*keys, "column", "_home", "_streak")
        .agg(
            F.timestamp_micros(F.min("first_at")).alias("first_ts"),
            F.timestamp_micros(F.max("last_at")).alias("last_ts"),
            F.sum("points").alias("points"),
            F.max("valor").alias("valor"),
        )
        .filter(F.col("points") >= min_points)
        .select(*keys, sensor_name(columns), "first_ts", "last_ts", "points", "valor")
    )


def _find_slice_streaks(piece: Slice, min_points: int, max_gap: int) -> Iterator[list]:
    for column_idx, (times, values) in enumerate(piece.columns):
        if len(times):
            breaks = (
                np.flatnonzero((values[1:] != values[:-1]) | (np.diff(times) > max_gap))
                + 1
            )
            first = np.append(0, breaks)
            last = np.append(breaks, len(times)) - 1
            is_candidate = (
                (last - first + 1 >= min_points)
                | (first == 0)
                | (last == len(times) - 1)
            )
            first = first[is_candidate]
            last = last[is_candidate]
            yield [
                column_idx,
                times[first],
                times[last],
                last - first + 1,
                values[first],
                first == 0,
                last == len(times) - 1,
            ]


_SPIKE_FIELDS = {
    "at": "long",
    "valor": "double",
    "window_median": "double",
    "window_mad": "double",
}
_SPIKE, _UNTESTED, _NEIGHBOUR = range(3)


def find_spikes(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    columns: Sequence[str],
    reach: int,
    factor: float,
) -> DataFrame:
    """Find points more than ``factor`` median absolute deviations from their window's median (Hampel test).

    A point is the maximum finite value at a timestamp, and its window spans ``reach`` points on either side. Points
    too close to a slice boundary are emitted with their neighbours and tested in a small second pass per key.
    """
    fields = {"column": "long", "role": "long", **_SPIKE_FIELDS}
    find_in_slice = partial(_find_slice_spikes, reach=reach, factor=factor)
    candidates = materialize(
        map_slices(df, keys, time_column, columns, find_in_slice, fields), "spikes"
    )
    group_keys = [*keys, "column"]

    def find_boundary_spikes(key: tuple, boundary_points: pa.Table) -> pa.Table:
        times, values, role = (
            boundary_points.sort_by("at")[name].to_numpy()
            for name in ("at", "valor", "role")
        )
        spike_idx, median, mad = _hampel_test(values, reach, factor)
        is_new = role[spike_idx] == _UNTESTED
        block = [
            times[spike_idx[is_new]],
            values[spike_idx[is_new]],
            median[is_new],
            mad[is_new],
        ]
        return build_result_table(dict(zip(group_keys, key)), _SPIKE_FIELDS, [block])

    boundary_groups = candidates.filter(F.col("role") != _SPIKE).groupBy(*group_keys)
    return (
        boundary_groups.applyInArrow(
            find_boundary_spikes,
            build_result_schema(candidates, group_keys, _SPIKE_FIELDS),
        )
        .unionByName(
            candidates.filter(F.col("role") == _SPIKE).select(
                *group_keys, *_SPIKE_FIELDS
            )
        )
        .select(
            *keys,
            sensor_name(columns),
            F.timestamp_micros("at").alias(time_column),
            *list(_SPIKE_FIELDS)[1:]
        )
    )


def _hampel_test(
    values: np.ndarray, reach: int, factor: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the index, window median and median absolute deviation of each spike."""
    if len(values) <= 2 * reach:
        return np.zeros(0, int), np.zeros(0), np.zeros(0)
    sorted_windows = np.sort(sliding_window_view(values, 2 * reach + 1), axis=1).T
    median = sorted_windows[reach]
    # The values closest to the median are adjacent in sorted order, which avoids a second sort.
    mad = np.maximum(
        median - sorted_windows[: reach + 1], sorted_windows[reach:] - median
    ).min(axis=0)
    spike_idx = np.flatnonzero(
        (mad > 0) & (np.abs(values[reach:-reach] - median) > factor * mad)
    )
    return spike_idx + reach, median[spike_idx], mad[spike_idx]


def _find_slice_spikes(piece: Slice, reach: int, factor: float) -> Iterator[list]:
    for column_idx, (times, values) in enumerate(piece.columns):
        spike_idx, median, mad = _hampel_test(values, reach, factor)
        yield [column_idx, _SPIKE, times[spike_idx], values[spike_idx], median, mad]
        if not piece.is_whole:
            edge_distance = np.minimum(
                np.arange(len(times)), np.arange(len(times))[::-1]
            )
            near_edge = edge_distance < 2 * reach
            yield [
                column_idx,
                np.where(edge_distance[near_edge] < reach, _UNTESTED, _NEIGHBOUR),
                times[near_edge],
                values[near_edge],
                None,
                None,
            ]
