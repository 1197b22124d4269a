"""Sigma clipping: iteratively remove each group's outliers until none remain.

Rows are pre-aggregated into value counts, so the cost depends on a group's distinct values rather than its row
count. Small groups are clipped within a single task. Larger groups use iterative distributed aggregation.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumplake import settings
from pumplake.operators.joins import null_safe_join
from pumplake.operators.slices import build_result_schema
from pumplake.sources.scratch import materialize

# Added to the threshold so that floating-point error never drops a value that lies exactly on it.
CLIP_TOLERANCE = 1e-9

_RESULT_FIELDS = {
    "value_count": "long",
    "kept_count": "long",
    "band_low": "double",
    "band_high": "double",
    "band_mean": "double",
}


def sigma_clip(
    df: DataFrame, keys: Sequence[str], value_col: str, num_sigmas: float
) -> DataFrame:
    """Clip each group of finite values; return ``value_count``, ``kept_count`` and the inliers' min, max and mean."""
    value_counts = materialize(
        df.groupBy(*keys, F.col(value_col).alias("value")).agg(
            F.count("*").alias("weight")
        ),
        "values",
    )
    is_large = F.col("count") > settings.get_slice_rows(df.sparkSession)
    large_groups = materialize(
        value_counts.groupBy(*keys).count().filter(is_large).select(*keys), "groups"
    )
    if large_groups.isEmpty():
        return _clip_in_tasks(value_counts, keys, num_sigmas)
    return _clip_in_tasks(
        null_safe_join(value_counts, large_groups, keys, "left_anti"), keys, num_sigmas
    ).unionByName(
        _clip_by_aggregation(
            null_safe_join(value_counts, large_groups, keys, "left_semi"),
            keys,
            num_sigmas,
        )
    )


def _clip_in_tasks(
    value_counts: DataFrame, keys: Sequence[str], num_sigmas: float
) -> DataFrame:
    def clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = [
                _compute_clipped_band(
                    values.values.to_numpy(), weights.values.to_numpy(), num_sigmas
                )
                for values, weights in zip(batch["value"], batch["weight"])
            ]
            yield pa.record_batch(
                [*batch.select(keys).columns, *map(pa.array, zip(*bands))],
                names=[*keys, *_RESULT_FIELDS],
            )

    grouped = value_counts.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("value", "weight"))).alias("entries")
    )
    return grouped.select(*keys, "entries.value", "entries.weight").mapInArrow(
        clip_batches, build_result_schema(grouped, keys, _RESULT_FIELDS)
    )


def _compute_clipped_band(
    values: np.ndarray, weights: np.ndarray, num_sigmas: float
) -> tuple:
    total_count = weights.sum()
    while True:
        kept_count = weights.sum()
        mean = values @ weights / kept_count
        deviations = np.abs(values - mean)
        is_outlier = (
            deviations
            > num_sigmas * np.sqrt(deviations**2 @ weights / kept_count)
            + CLIP_TOLERANCE
        )
        if not is_outlier.any():
            return total_count, kept_count, values[0], values[-1], mean
        values = values[~is_outlier]
        weights = weights[~is_outlier]


def _clip_by_aggregation(
    value_counts: DataFrame, keys: Sequence[str], num_sigmas: float
) -> DataFrame:
    """Clip by iterative aggregation. Inliers always form a range, so only each group's bounds are carried forward."""
    value_counts = materialize(value_counts, "values")
    bands = value_counts.groupBy(*keys).agg(
        F.sum("weight").alias("value_count"),
        F.min("value").alias("floor"),
        F.max("value").alias("ceiling"),
        F.expr("sum(value * weight) / sum(weight) AS band_mean"),
    )
    # Measure deviations from the previous mean to keep the variance numerically stable far from zero.
    threshold_sql = (
        f"{num_sigmas} * sqrt(greatest(squares - drift * drift, 0)) + {CLIP_TOLERANCE}"
    )
    while True:
        bands = materialize(
            null_safe_join(
                value_counts,
                bands.select(*keys, "value_count", "floor", "ceiling", "band_mean"),
                keys,
            )
            .filter("value BETWEEN floor AND ceiling")
            .groupBy(*keys, "value_count", "band_mean")
            .agg(
                F.sum("weight").alias("kept_count"),
                F.min("value").alias("band_low"),
                F.max("value").alias("band_high"),
                F.expr("sum((value - band_mean) * weight) / sum(weight) AS drift"),
                F.expr(
                    "sum(pow(value - band_mean, 2) * weight) / sum(weight) AS squares"
                ),
            )
            .withColumn("band_mean", F.expr("band_mean + drift"))
            .withColumn(
                "floor", F.expr(f"greatest(band_low, band_mean - ({threshold_sql}))")
            )
            .withColumn(
                "ceiling", F.expr(f"least(band_high, band_mean + ({threshold_sql}))")
            ),
            "bands",
        )
        if bands.filter("floor > band_low OR ceiling < band_high").isEmpty():
            return bands.select(*keys, *_RESULT_FIELDS)
