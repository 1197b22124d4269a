"""Pump survival analysis: a lifetime distribution per brand, and remaining useful life per run."""

import math
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumplake.analytics.fleet import run_lives
from pumplake.functions.clock import DAY, to_epoch_micros, interval_end_micros, utc_day
from pumplake.functions.columns import finite_sql
from pumplake.models.training import clamp_sql, fit_and_score, median_while_running
from pumplake.operators.joins import interval_join, lookup_join
from pumplake.operators.slices import build_result_schema, build_result_table
from pumplake.schema import RUN_END, RUN_START, TIME, WELL
from pumplake.sources.lake import Lake

# The relative bin width for log-lifetimes, and the number of moments about the bin midpoint summed per bin.
# The likelihood's approximation error is about (width / 2) ** powers, which is below double precision.
_BIN_WIDTH = 1 / 32
_POWERS = 9

_FIT_FIELDS = {
    "runs": "long",
    "pulled": "long",
    "shape": "double",
    "scale_days": "double",
    "median_life_days": "double",
}

# The survival model takes the logarithm of the remaining days, which can be zero, so this offset is added first.
_OFFSET_DAYS = 1


def fit_weibull_by_brand(runs: DataFrame, as_of: datetime) -> DataFrame:
    """Fit a maximum-likelihood Weibull distribution to each brand's run life, with installed pumps right-censored.

    Solving for the shape requires the sum of ``life ** shape`` at many candidate shapes. Instead of scanning the
    runs for each one, a single aggregation computes enough moments per narrow lifetime bin to evaluate that sum
    as a Taylor series for any shape. A brand has fewer than 2,000 bins regardless of its number of runs.
    """
    lifetimes = run_lives(runs, as_of)
    max_lifetimes = lifetimes.groupBy("brand").agg(F.max("life").alias("longest"))
    bin_midpoint = F.exp((F.floor(F.log("depth") / _BIN_WIDTH) + 0.5) * _BIN_WIDTH)
    bins = (
        lookup_join(
            lifetimes.withColumn("days", F.expr(f"life div {DAY}")),
            max_lifetimes,
            ["brand"],
            spread_by="days",
        )
        .withColumn("depth", F.expr("log1p((longest - life) / life)"))
        .withColumn("middle", F.when(F.col("depth") > 0, bin_midpoint).otherwise(0.0))
        .groupBy("brand", "longest", "middle")
        .agg(
            F.array(
                *[
                    F.expr(f"sum(pow(depth - middle, {power}))")
                    for power in range(_POWERS)
                ]
            ).alias("moments"),
            F.count_if("is_pulled").alias("pulled"),
            F.expr("sum(if(is_pulled, depth, 0)) AS pulled_depth"),
            F.expr(
                "min(if(is_pulled, life, null)) < max(if(is_pulled, life, null)) AS pulled_vary"
            ),
        )
    )
    return bins.groupBy("brand").applyInArrow(
        _fit_weibull, build_result_schema(bins, ["brand"], _FIT_FIELDS)
    )


def _fit_weibull(key: tuple, bins: pa.Table) -> pa.Table:
    """Maximize the profile likelihood by bisection. A run's ``depth`` is the log ratio ``log(longest / life)``."""
    midpoints = bins["middle"].to_numpy()
    pulled_counts = bins["pulled"].to_numpy()
    moments = np.array(bins["moments"].to_pylist())
    counts = [int(moments[:, 0].sum()), pulled_counts.sum()]
    if np.count_nonzero(pulled_counts) < 2 and not any(bins["pulled_vary"].to_pylist()):
        return build_result_table(
            {"brand": key[0]}, _FIT_FIELDS, [[*counts, None, None, None]]
        )

    def compute_weighted_stats(shape: float) -> tuple[float, float]:
        """Return the sum of the weights ``exp(-shape * depth)`` over all runs, and the weighted mean ``depth``."""
        taylor_coeffs = np.array(
            [(-shape) ** power / math.factorial(power) for power in range(_POWERS - 1)]
        )
        decay = np.exp(-shape * midpoints)
        weights = decay * (moments[:, :-1] @ taylor_coeffs)
        return (
            weights.sum(),
            (weights @ midpoints + decay @ (moments[:, 1:] @ taylor_coeffs))
            / weights.sum(),
        )

    mean_pulled_log_ratio = bins["pulled_depth"].to_numpy().sum() / pulled_counts.sum()
    low, high = 1e-4, 1e18
    for _ in range(70):
        shape = math.sqrt(low * high)
        low, high = (
            (shape, high)
            if 1 / shape + compute_weighted_stats(shape)[1] > mean_pulled_log_ratio
            else (low, shape)
        )
    scale = (
        bins["longest"][0].as_py()
        / DAY
        * (compute_weighted_stats(shape)[0] / pulled_counts.sum()) ** (1 / shape)
    )
    return build_result_table(
        {"brand": key[0]},
        _FIT_FIELDS,
        [[*counts, shape, scale, scale * math.log(2) ** (1 / shape)]],
    )


def predict_remaining_days(
    lake: Lake, readings: DataFrame, runs: DataFrame, as_of: datetime
) -> DataFrame:
    """Return ``predicted_days`` per run and UTC day with readings, and the actual ``days_left`` if the run has ended.

    The model is a Weibull survival regression on the full remaining life. Ongoing runs are included in training
    as right-censored observations. The prediction is the median survival time.
    """
    as_of_micros = to_epoch_micros(as_of)
    sensors = ["vibracion", "temperatura", "corriente", "presion"]
    start = F.unix_micros(RUN_START).alias("_start")
    end = F.min(interval_end_micros(RUN_END)).alias("_end")
    run_intervals = runs.groupBy(WELL, start).agg(end)
    baseline_window = (
        Window.partitionBy(WELL, "_start")
        .orderBy(F.unix_date("fecha"))
        .rangeBetween(-14, 0)
    )
    daily_df = (
        interval_join(
            readings,
            run_intervals,
            [WELL],
            F.unix_micros(TIME),
            F.col("_start"),
            F.col("_end"),
        )
        .groupBy(WELL, "_start", "_end", utc_day(TIME).alias("fecha"))
        .agg(
            F.max(F.unix_micros(TIME)).alias("seen"),
            *[median_while_running(name).alias(name) for name in sensors],
        )
        .withColumns(
            {f"usual_{name}": F.avg(name).over(baseline_window) for name in sensors}
        )
        .selectExpr(
            "*",
            "timestamp_micros(_start) AS run_start",
            f"(seen - _start) / {DAY} AS age",
            f"(least(_end, {as_of_micros}) - seen) / {DAY} AS survived",
            f"if(_end <= {as_of_micros}, survived, null) AS days_left",
            "double(days_left IS NOT NULL) AS ended",
        )
    )
    scored = fit_and_score(
        lake,
        "remaining_run_life",
        daily_df,
        keep=[WELL, "run_start", "fecha", "days_left", "ended"],
        features={
            "age": "log1p(age)",
            "vibration": clamp_sql("vibracion - 0.35", 0, 0.6),
            "no_vibration_gauge": "int(vibracion IS NULL)",
            "age_without_gauge": "if(vibracion IS NULL, log1p(age), 0)",
            **{
                f"{name}_drift": clamp_sql(f"ln({name} / usual_{name})", -0.2, 0.2)
                for name in sensors
            },
        },
        target=f"if(survived >= 0, survived + {_OFFSET_DAYS}, null)",
        estimator=AFTSurvivalRegression(
            censorCol="ended", quantileProbabilities=[0.5], quantilesCol="median"
        ),
        output=vector_to_array("median")[0],
    )
    prediction_sql = (
        f"greatest({finite_sql('learned')} - {_OFFSET_DAYS}, 0) AS predicted_days"
    )
    return scored.selectExpr(
        WELL, "run_start", "fecha", "held_out", "days_left", prediction_sql
    )
