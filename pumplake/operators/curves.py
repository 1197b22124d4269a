"""Piecewise time series operators: resampling, downsampling and change-point segmentation."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumplake.functions.clock import HOUR, periods
from pumplake.functions.columns import is_finite
from pumplake.operators.slices import (
    Slice,
    map_slices,
    build_result_schema,
    build_result_table,
)
from pumplake.operators.spreading import spread

# Gains within this tolerance are treated as equal, so that floating-point error never decides a split.
GAIN_TOLERANCE = 1e-9


def resample_to_grid(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str],
    step: int,
    max_gap: int,
) -> DataFrame:
    """Resample to multiples of ``step``, interpolating linearly between points at most ``max_gap`` apart.

    Finite values that share a timestamp are averaged first. Grid points with no value in any column are omitted.
    """
    fields = {"at": "long", **{f"v{index}": "double" for index in range(len(columns))}}
    resample_fn = partial(_resample_chunk, step=step, max_gap=max_gap)
    resampled = map_slices(
        df,
        keys,
        time_col,
        columns,
        resample_fn,
        fields,
        per_instant="avg",
        margin=max_gap,
    )
    value_cols = [
        F.col(f"v{index}").alias(column) for index, column in enumerate(columns)
    ]
    return resampled.select(
        *keys, F.timestamp_micros("at").alias(time_col), *value_cols
    )


def _resample_chunk(piece: Slice, step: int, max_gap: int) -> Iterator[list]:
    next_steps = np.unique(
        np.concatenate(
            [np.zeros(0, int), *[-(-times // step) for times, _ in piece.columns]]
        )
    )
    grid_times = np.unique(next_steps[:, None] + np.arange(max_gap // step + 1)) * step
    if not piece.is_whole:
        grid_times = grid_times[(grid_times >= piece.start) & (grid_times < piece.end)]
    resampled = np.full((len(piece.columns), len(grid_times)), np.nan)
    for (times, values), result in zip(piece.columns, resampled):
        prev_idx = np.searchsorted(times, grid_times, "right") - 1
        next_idx = np.searchsorted(times, grid_times, "left")
        valid_idx = np.flatnonzero((prev_idx >= 0) & (next_idx < len(times)))
        valid_idx = valid_idx[
            times[next_idx[valid_idx]] - times[prev_idx[valid_idx]] <= max_gap
        ]
        left = prev_idx[valid_idx]
        right = next_idx[valid_idx]
        delta = (
            (values[right] - values[left])
            * (grid_times[valid_idx] - times[left])
            / np.maximum(times[right] - times[left], 1)
        )
        result[valid_idx] = values[left] + delta
    has_value = ~np.isnan(resampled).all(axis=0)
    yield [
        grid_times[has_value],
        *[pa.array(result[has_value], from_pandas=True) for result in resampled],
    ]


def downsample(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    tolerance: float,
    piece_points: int = 500_000,
) -> DataFrame:
    """Flag as ``kept`` enough points that linear interpolation reproduces the rest within ``tolerance``.

    Uses the maximum finite value per timestamp and extends each segment greedily. To bound task size, each series
    is split into independent chunks at the first hour boundary after every ``piece_points`` points.
    """
    fields = {"at": "long", "value": "double", "kept": "boolean"}

    def flag_kept_points(key: tuple, piece: pa.Table) -> pa.Table:
        times, values = (
            piece.sort_by("at")[name].to_numpy() for name in ("at", "value")
        )
        return build_result_table(
            dict(zip(keys, key)),
            fields,
            [[times, values, _swinging_door_indices(times, values, tolerance)]],
        )

    micros = F.unix_micros(time_col)
    row_count = df.count()
    valid_df = df.where(micros.isNotNull() & is_finite(value_col)).select(
        *keys, periods(micros, HOUR), micros, value_col
    )
    by_hour = spread(
        valid_df.toDF(*keys, "hour", "at", "value"), row_count, *keys, "hour"
    )
    points = by_hour.groupBy(*keys, "hour", "at").agg(F.max("value").alias("value"))
    preceding_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("hour")
    ) - F.col("count")
    hourly_counts = spread(points.groupBy(*keys, "hour").count(), row_count, *keys)
    chunk_ids = spread(
        hourly_counts.withColumn("piece", periods(preceding_count, piece_points)),
        row_count,
        *keys,
        "hour",
    )
    chunked = points.join(chunk_ids.hint("shuffle_hash"), [*keys, "hour"]).select(
        *keys, "piece", "at", "value"
    )
    by_chunk = spread(chunked, row_count, *keys, "piece").groupBy(*keys, "piece")
    flagged = by_chunk.applyInArrow(
        flag_kept_points, build_result_schema(df, keys, fields)
    )
    return flagged.select(
        *keys,
        F.timestamp_micros("at").alias(time_col),
        F.col("value").alias(value_col),
        "kept",
    )


def _swinging_door_indices(
    times: np.ndarray, values: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of points to keep, extending each segment while its slope fits all intermediate points."""
    keep_mask = np.zeros(len(times), bool)
    keep_mask[[0, -1]] = True
    anchor, lookahead = 0, 64
    while anchor < len(times) - 1:
        window = slice(anchor + 1, anchor + 1 + lookahead)
        rise = values[window] - values[anchor]
        run = times[window] - times[anchor]
        min_slope = np.maximum.accumulate((rise - tolerance) / run)
        max_slope = np.minimum.accumulate((rise + tolerance) / run)
        if length := ((rise / run < min_slope) | (rise / run > max_slope)).argmax():
            anchor, lookahead = anchor + length, 64
            keep_mask[anchor] = True
        elif window.stop < len(times):
            lookahead *= 4
        else:
            break
    return keep_mask


def segment_by_level(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    min_points: int,
    min_gain: float,
) -> DataFrame:
    """Run binary segmentation on squared error; return each segment's ``first_ts``, ``last_ts``, ``points``, ``level``.

    The best split depends on the whole series, so ``df`` must be pre-aggregated to one row per key and period,
    such as an hour. Task size is then bounded by the number of periods.
    """
    fields = {
        "first_ts": "long",
        "last_ts": "long",
        "points": "long",
        "level": "double",
    }

    def segment_series(key: tuple, series: pa.Table) -> pa.Table:
        times, values = (
            series.sort_by("at")[name].to_numpy() for name in ("at", "value")
        )
        starts = np.array(sorted(_find_segment_starts(values, min_points, min_gain)))
        sizes = np.diff(starts, append=len(times))
        arrays = [
            times[starts],
            times[starts + sizes - 1],
            sizes,
            np.add.reduceat(values, starts) / sizes,
        ]
        return build_result_table(dict(zip(keys, key)), fields, [arrays])

    return (
        df.select(
            *keys, F.unix_micros(time_col).alias("at"), F.col(value_col).alias("value")
        )
        .groupBy(*keys)
        .applyInArrow(segment_series, build_result_schema(df, keys, fields))
        .withColumns(
            {name: F.timestamp_micros(name) for name in ("first_ts", "last_ts")}
        )
    )


def _find_segment_starts(
    values: np.ndarray, min_points: int, min_gain: float
) -> Iterator[int]:
    pending = [(0, len(values))]
    while pending:
        start, end = pending.pop()
        size = end - start
        left_sizes = np.arange(min_points, size - min_points + 1)
        cusum = np.cumsum(values[start:end] - values[start:end].mean())[left_sizes - 1]
        gains = cusum**2 * size / (left_sizes * (size - left_sizes))
        if len(gains) and gains.max() > min_gain + GAIN_TOLERANCE:
            split = start + left_sizes[np.argmax(gains >= gains.max() - GAIN_TOLERANCE)]
            pending += [(start, split), (split, end)]
        else:
            yield start
