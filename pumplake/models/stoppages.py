"""Stoppage models: risk prediction, cause classification, and grouping of wells that trip together."""

import unicodedata
from functools import cache

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumplake.functions.clock import HOUR, periods
from pumplake.functions.columns import is_unplanned, label
from pumplake.models.training import (
    clamp_sql,
    fit_and_store,
    held_out,
    trailing_hours_window,
    fit_and_score,
    aggregate_well_hours,
)
from pumplake.operators.graph import group_by_shared_items
from pumplake.schema import STOP_START, WELL
from pumplake.sources.lake import Lake

# The sensors that drift before a trip, each with the relative change at which its drift feature saturates at 1.
WARNING_CHANGE_THRESHOLDS = {
    "temperatura": 0.06,
    "vibracion": 0.4,
    "corriente": 0.12,
    "presion": -0.12,
}


def risk(
    lake: Lake, readings: DataFrame, stoppages: DataFrame, horizon_hours: int = 6
) -> DataFrame:
    """Predict each well-hour's ``risk`` of an unplanned stoppage within the horizon, with the actual ``label``.

    The features measure each warning sensor's drift from its rolling baselines over the past day and past few hours.
    """
    stop_hour = periods(F.unix_micros(STOP_START), HOUR)
    positive_labels = (
        stoppages.filter(is_unplanned())
        .select(
            WELL,
            F.explode(F.sequence(stop_hour - horizon_hours, stop_hour - 1)).alias(
                "hour"
            ),
        )
        .distinct()
        .withColumn("label", F.lit(True))
    )
    baselines = {}
    features = {"turning": clamp_sql("turning", 0, 1)}
    for window_name, window in {
        "day": trailing_hours_window(24, 2),
        "hours": trailing_hours_window(3, 2),
    }.items():
        drifts = {}
        for sensor, threshold in WARNING_CHANGE_THRESHOLDS.items():
            baselines[f"{sensor}_{window_name}"] = F.avg(sensor).over(window)
            drifts[f"{sensor}_over_{window_name}"] = clamp_sql(
                f"ln({sensor} / {sensor}_{window_name}) / {threshold}", 0, 1
            )
        features.update(
            {
                **drifts,
                f"any_over_{window_name}": f"greatest({', '.join(drifts.values())})",
            }
        )

    hourly_df = (
        aggregate_well_hours(readings, list(WARNING_CHANGE_THRESHOLDS))
        .join(positive_labels, [WELL, "hour"], "left")
        .fillna({"label": False})
    )
    scored = fit_and_score(
        lake,
        "stoppage_risk",
        hourly_df.withColumns(baselines),
        keep=[WELL, "hour_start", "label"],
        features=features,
        target="label",
        estimator=LogisticRegression(
            maxIter=20, regParam=1e-3, tol=1e-4, family="binomial"
        ),
        output=F.get(vector_to_array("probability"), 1),
    )
    return scored.selectExpr(
        WELL, "hour_start", "held_out", "label", "coalesce(learned, 0) AS risk"
    )


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return the accented lowercase Latin letters and their base letters, as arguments for ``F.translate``."""
    decomposed = {
        chr(code): unicodedata.normalize("NFD", chr(code))
        for code in range(0x80, 0x2000)
    }
    base_letters = {
        letter: parts[0]
        for letter, parts in decomposed.items()
        if "a" <= parts[0] <= "z"
    }
    return "".join(base_letters), "".join(base_letters.values())


def extract_distinct_words(text: Column | str) -> Column:
    """Tokenize text into distinct lowercase words, stripping both composed and decomposed accents."""
    normalized = F.regexp_replace(
        F.translate(F.lower(F.upper(text)), *_build_accent_mapping()), r"\p{M}+", ""
    )
    return F.array_distinct(F.regexp_extract_all(normalized, F.lit("[a-z]+"), 0))


def predict_causes(lake: Lake, stoppages: DataFrame) -> DataFrame:
    """Return each commented report with its reported ``cause`` and the ``predicted_cause`` based on its comment."""
    reports = stoppages.filter(F.col("comentario").isNotNull()).select(
        WELL,
        STOP_START,
        "comentario",
        held_out(),
        label("categoria_secundaria").alias("cause"),
    )
    examples = reports.withColumn("words", extract_distinct_words("comentario"))
    train_df = examples.filter("NOT held_out AND cause IS NOT NULL")
    if train_df.isEmpty():
        return reports.withColumn("predicted_cause", F.lit(None).cast("string"))
    stages = [
        StringIndexer(inputCol="known_cause", outputCol="label"),
        HashingTF(
            inputCol="words", outputCol="features", numFeatures=2**14, binary=True
        ),
        NaiveBayes(smoothing=0.05),
    ]
    labelled_df = train_df.withColumnRenamed("cause", "known_cause")
    indexer, hasher, classifier = fit_and_store(
        lake, "stoppage_causes", Pipeline(stages=stages), labelled_df
    ).stages
    predicted_cause = F.lit(indexer.labels)[F.col("prediction").cast("int")]
    return classifier.transform(hasher.transform(examples)).select(
        *reports.columns, predicted_cause.alias("predicted_cause")
    )


def group_wells_by_shared_trips(
    stoppages: DataFrame, min_shared_trips: int = 3
) -> DataFrame:
    """Assign each well to a connected component of wells linked by unplanned stoppages with identical start times."""
    trips = stoppages.filter(is_unplanned() & F.col(STOP_START).isNotNull()).select(
        WELL, STOP_START
    )
    components = group_by_shared_items(
        trips.toDF("node", "item"), min_shared_trips
    ).withColumnRenamed("node", WELL)
    return (
        stoppages.select(WELL)
        .distinct()
        .join(components, WELL, "left")
        .selectExpr(
            WELL,
            f"coalesce(component, {WELL}) AS group_id",
            "coalesce(size, 1) AS group_size",
            "coalesce(links, 0) AS linked_wells",
        )
    )
