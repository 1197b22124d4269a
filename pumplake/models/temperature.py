"""Motor temperature models: a forecast from its own history, and an estimate from the other sensors.

Both models use Huber loss, because the large swings around stoppages are outliers that would bias a least-squares
fit away from typical hours.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumplake.functions.columns import finite
from pumplake.models.training import (
    clamp_sql,
    hour_of_day_features,
    trailing_hours_window,
    fit_and_score,
    aggregate_well_hours,
)
from pumplake.schema import WELL
from pumplake.sources.lake import Lake

# Typical current (A), frequency (Hz) and vibration. Features are centred on these, so nulls are imputed as typical.
TYPICAL_CURRENT = 50
TYPICAL_SPEED = 52
TYPICAL_VIBRATION = 0.4


def forecast(lake: Lake, readings: DataFrame, hours_ahead: int = 3) -> DataFrame:
    """Return each well-hour's median temperature, with the actual and forecast values ``hours_ahead`` hours later.

    The model predicts the change in temperature, capturing the daily cycle while the pump is running and the
    recovery to baseline after a stoppage.
    """
    current_temperature = F.col("current_value")
    hourly_df = (
        aggregate_well_hours(
            readings, ["temperatura"], current_value=F.median(finite("temperatura"))
        )
        .filter(current_temperature.isNotNull())
        .withColumns(
            {
                "future_value": F.max(current_temperature).over(
                    trailing_hours_window(-hours_ahead, -hours_ahead)
                ),
                "excess": current_temperature
                - F.avg("temperatura").over(trailing_hours_window(24, 1)),
                "step": current_temperature
                - F.max("temperatura").over(trailing_hours_window(1, 1)),
                "steady": F.expr("int(coalesce(turning > 0.9, true))"),
            }
        )
    )
    scored = fit_and_score(
        lake,
        "temperature_forecast",
        hourly_df,
        keep=[WELL, "hour_start", "current_value", "future_value"],
        features={
            **{
                name: f"steady * {expr}"
                for name, expr in hour_of_day_features().items()
            },
            "cooled": f"(1 - steady) * {clamp_sql('excess + 3', -60, 0)}",
            "warming": f"steady * {clamp_sql('excess + 3', -60, 0)}",
            "overheated": clamp_sql("excess - 3", 0, 30),
            "step": f"steady * {clamp_sql('step', -1, 1)}",
        },
        target="future_value - current_value",
        estimator=_build_huber_regression(),
    )
    return scored.withColumn(
        "forecast", F.expr("current_value + coalesce(learned, 0)")
    ).select(
        WELL, "hour_start", "held_out", "current_value", "future_value", "forecast"
    )


def estimate_temperature(lake: Lake, readings: DataFrame) -> DataFrame:
    """Estimate each well-hour's temperature from the other sensors, and return it with the measured value."""
    input_sensors = ["corriente", "frecuencia", "presion", "vibracion"]
    hourly_df = (
        aggregate_well_hours(
            readings, input_sensors, measured=F.median(finite("temperatura"))
        )
        .filter("turning IS NOT NULL")
        .withColumns(
            {
                "usual_current": F.avg("corriente").over(trailing_hours_window(24, 0)),
                "usual_pressure": F.avg("presion").over(trailing_hours_window(24, 0)),
                "was_turning": F.coalesce(
                    F.max("turning").over(trailing_hours_window(1, 1)), "turning"
                ),
                "running": F.expr("int(turning > 0.5)"),
            }
        )
    )
    running_features = {
        **hour_of_day_features(),
        "current": clamp_sql(f"corriente - {TYPICAL_CURRENT}", -50, 100),
        "current_without_speed": clamp_sql(
            f"if(frecuencia IS NULL, corriente - {TYPICAL_CURRENT}, 0)", -50, 100
        ),
        "load_change": clamp_sql("ln(corriente / usual_current)", -0.5, 0.5),
        "pressure_change": clamp_sql("ln(presion / usual_pressure)", -0.5, 0.5),
        "speed": clamp_sql(f"frecuencia - {TYPICAL_SPEED}", -20, 20),
        "vibration": clamp_sql(f"vibracion - {TYPICAL_VIBRATION}", -0.4, 0.5),
    }
    scored = fit_and_score(
        lake,
        "virtual_temperature",
        hourly_df,
        keep=[WELL, "hour_start", "measured"],
        features={
            "running": "running",
            "partly_running": "turning - running",
            "just_switched": "was_turning - running",
            **{name: f"running * {expr}" for name, expr in running_features.items()},
        },
        target="measured",
        estimator=_build_huber_regression(),
    )
    return scored.selectExpr(
        WELL, "hour_start", "held_out", "measured", "coalesce(learned, 0) AS estimated"
    )


def _build_huber_regression() -> LinearRegression:
    return LinearRegression(loss="huber", maxIter=30, tol=1e-4)
