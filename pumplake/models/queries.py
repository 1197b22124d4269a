"""Queries that fit and apply the models on a snapshot, each as a function of ``(spark, data_dir)``.

Fitted models and parameters are stored in a scratch lake.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pumplake.models import behaviour, run_life, search, stoppages, temperature
from pumplake.plans.queries import store_documents
from pumplake.sources.lake import Lake
from pumplake.sources.snapshot import SNAPSHOT_AS_OF, Snapshot


def stoppage_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk of an unplanned stoppage in the next six hours per well and hour, with the actual outcome."""
    snapshot = Snapshot(spark, data_dir)
    return stoppages.risk(Lake.scratch(spark), snapshot.readings, snapshot.stoppages)


def stoppage_cause_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cause of each commented stoppage from its comment, to impute missing causes."""
    return stoppages.predict_causes(
        Lake.scratch(spark), Snapshot(spark, data_dir).stoppages
    )


def wells_tripping_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group wells that repeatedly trip at the same timestamp, which reveals shared power supplies."""
    return stoppages.group_wells_by_shared_trips(Snapshot(spark, data_dir).stoppages)


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast motor temperature three hours ahead per well and hour, with the current and actual future values."""
    return temperature.forecast(Lake.scratch(spark), Snapshot(spark, data_dir).readings)


def virtual_temperature_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate motor temperature from the other sensors per well and hour, as a fallback for a failed gauge."""
    return temperature.estimate_temperature(
        Lake.scratch(spark), Snapshot(spark, data_dir).readings
    )


def run_life_weibull(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_AS_OF
) -> DataFrame:
    """Fit a Weibull lifetime distribution per pump brand; a shape below 1 means early failures, above 1 wear-out."""
    return run_life.fit_weibull_by_brand(Snapshot(spark, data_dir).runs, as_of)


def remaining_run_life(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_AS_OF
) -> DataFrame:
    """Estimate the pump's remaining useful life in days, per run and day, for replacement planning."""
    snapshot = Snapshot(spark, data_dir)
    return run_life.predict_remaining_days(
        Lake.scratch(spark), snapshot.readings, snapshot.runs, as_of
    )


def reading_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each reading's current, pressure and temperature, relative to its well."""
    return behaviour.score_anomalies(
        Lake.scratch(spark), Snapshot(spark, data_dir).readings
    )


def operating_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster well-hours into six operating modes by median current, pressure and temperature."""
    return behaviour.operating_modes(
        Lake.scratch(spark), Snapshot(spark, data_dir).readings
    )


def similar_well_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each well-day, find the five days of other wells with the most similar temperature curve."""
    return behaviour.find_similar_days(Snapshot(spark, data_dir).readings)


def document_semantic_search(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Build and index all daily documents, and retrieve the ``top`` matches for each engineer's question."""
    snapshot = Snapshot(spark, data_dir)
    lake = Lake.scratch(spark)
    search.build_index(lake, store_documents(lake, snapshot))
    return search.search(lake, snapshot.read("engineer_questions"), top)
