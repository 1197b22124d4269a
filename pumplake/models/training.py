"""Shared utilities for the supervised models: the holdout split, hourly features, and model fitting and persistence."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pumplake.analytics.timeseries import aggregate_by_hour
from pumplake.functions.clock import HOUR, periods
from pumplake.functions.columns import finite_sql
from pumplake.schema import IDLE_CURRENT, WELL
from pumplake.sources.lake import Lake
from pumplake.sources.scratch import materialize

HOLDOUT_WELL_SUFFIXES = ["0", "1", "2"]

_IS_RUNNING_SQL = f"{finite_sql('corriente')} >= {IDLE_CURRENT}"


def held_out() -> Column:
    """Return the ``held_out`` flag, which excludes a well from training based on the last digit of its number."""
    return F.right(WELL, F.lit(1)).isin(HOLDOUT_WELL_SUFFIXES).alias("held_out")


def median_while_running(sensor: str) -> Column:
    """Return an aggregate expression for the median of a sensor's finite, positive values while the pump is running."""
    return F.expr(
        f"median(if({_IS_RUNNING_SQL} AND {finite_sql(sensor)} > 0, {sensor}, null))"
    )


def aggregate_well_hours(
    readings: DataFrame, sensors: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Aggregate readings by well and hour.

    The result has each sensor's median while the pump is running, the fraction of readings in which it is running
    (``turning``), and any ``extra_aggs``.
    """
    medians = {name: median_while_running(name) for name in sensors}
    hourly_df = aggregate_by_hour(
        readings,
        **medians,
        turning=F.expr(f"avg(int({_IS_RUNNING_SQL}))"),
        **extra_aggs,
    )
    return hourly_df.withColumn("hour", periods(F.unix_micros("hour_start"), HOUR))


def trailing_hours_window(start_hours_ago: int, end_hours_ago: int) -> WindowSpec:
    """Return a per-well range window from ``start_hours_ago`` to ``end_hours_ago``, inclusive.

    The window applies to the output of ``aggregate_well_hours``, so each partition has at most 8,784 rows per year,
    regardless of the well's sampling rate.
    """
    return (
        Window.partitionBy(WELL)
        .orderBy("hour")
        .rangeBetween(-start_hours_ago, -end_hours_ago)
    )


def hour_of_day_features() -> dict[str, str]:
    """Return SQL expressions for a cyclical (sine and cosine) encoding of the hour of day."""
    angle = f"hour % 24 * {2 * math.pi / 24}D"
    return {"day_sine": f"sin({angle})", "day_cosine": f"cos({angle})"}


def clamp_sql(expr: str, lower: float, upper: float) -> str:
    """Return SQL that clamps a value to the bounds, so that a failed gauge cannot dominate a fit. Null becomes 0."""
    return f"greatest({lower}D, least({upper}D, coalesce(double({expr}), 0)))"


def fit_and_store(
    lake: Lake, model_name: str, estimator: Estimator, train_df: DataFrame
) -> Model:
    """Fit a model, save it to the lake and reload it, so that scores always come from the persisted model."""
    model = estimator.fit(train_df)
    model.write().overwrite().save(lake.model(model_name))
    return type(model).load(lake.model(model_name))


def fit_and_score(
    lake: Lake,
    model_name: str,
    df: DataFrame,
    *,
    keep: Sequence[str],
    features: Mapping[str, str],
    target: str,
    estimator: Estimator,
    output: Column | None = None,
) -> DataFrame:
    """Fit ``estimator`` on the training wells' rows with a non-null ``target``, and score every row.

    The features and the target are SQL expressions over ``df``. The result has the ``keep`` columns,
    ``held_out`` and ``learned``, which is the model's prediction or the given ``output``, or null if the
    training set is empty.
    """
    features_sql = (
        f"cast(array({', '.join(features.values())}) AS array<double>) AS features"
    )
    features_df = materialize(
        df.selectExpr(*keep, f"double({target}) AS target", features_sql), "features"
    )
    examples = features_df.withColumns(
        {"held_out": held_out(), "features": array_to_vector("features")}
    )
    train_df = examples.filter("NOT held_out AND target IS NOT NULL")
    if train_df.isEmpty():
        return examples.withColumn("learned", F.lit(None).cast("double"))
    model = fit_and_store(lake, model_name, estimator.setLabelCol("target"), train_df)
    return model.transform(examples).withColumn(
        "learned", F.col("prediction") if output is None else output
    )
