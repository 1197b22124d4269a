"""Unsupervised models of well behaviour: anomaly scoring, operating mode clustering and similar-day search."""

from itertools import combinations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumplake.analytics.timeseries import KEY_SENSORS, aggregate_by_hour
from pumplake.functions.clock import utc_day
from pumplake.functions.columns import finite, is_finite
from pumplake.operators.joins import lookup_join
from pumplake.operators.nearest import nearest_in_other_groups
from pumplake.schema import TIME, WELL
from pumplake.session import run_concurrently, create_small_df
from pumplake.sources.lake import Lake
from pumplake.sources.scratch import materialize

WELL_BEHAVIOUR = "well_behaviour"
OPERATING_MODES = "operating_modes"

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
ANOMALY_THRESHOLD = 16.266
MIN_BEHAVIOUR_ROWS = 30
MIN_DETERMINANT = 1e-6

# k-means can converge to a poor local optimum, so the best of several restarts is kept.
KMEANS_RESTARTS = 4
GRID_CELLS_PER_STDDEV = 16


def fit_behaviour(readings: DataFrame) -> DataFrame:
    """Compute the key sensors' means, standard deviations and correlations per well, with a ``usable`` flag."""
    moments = [
        F.expr(f"{moment}({name}) AS {moment}_{name}")
        for name in KEY_SENSORS
        for moment in ("avg", "std")
    ]
    correlations = [
        F.expr(f"try_divide(covar_samp({a}, {b}), std({a}) * std({b})) AS r{i}{j}")
        for (i, a), (j, b) in combinations(enumerate(KEY_SENSORS), 2)
    ]
    all_sensors_vary = F.expr(
        " AND ".join(f"min({sensor}) < max({sensor})" for sensor in KEY_SENSORS)
    )
    return (
        readings.groupBy(WELL)
        .agg(
            *moments,
            *correlations,
            (all_sensors_vary & (F.count("*") >= MIN_BEHAVIOUR_ROWS)).alias("usable"),
        )
        .withColumn(
            "determinant",
            F.expr("1 + 2 * r01 * r02 * r12 - r01 * r01 - r02 * r02 - r12 * r12"),
        )
        .withColumn(
            "usable", F.col("usable") & (F.col("determinant") >= MIN_DETERMINANT)
        )
    )


def score_anomalies(lake: Lake, readings: DataFrame) -> DataFrame:
    """Score each reading by its squared Mahalanobis distance from its well's mean.

    Only readings with a timestamp and finite, positive values for all key sensors are included.
    """
    valid_readings = readings.select(WELL, TIME, *KEY_SENSORS).filter(
        F.col(TIME).isNotNull()
    )
    for sensor in KEY_SENSORS:
        valid_readings = valid_readings.filter(finite(sensor) > 0)
    well_stats = lake.gold(WELL_BEHAVIOUR).create_or_replace(
        fit_behaviour(valid_readings)
    )
    z_scores = {
        f"z{index}": F.expr(f"({name} - avg_{name}) / std_{name}")
        for index, name in enumerate(KEY_SENSORS)
    }
    # The inverse of the 3x3 correlation matrix is expanded in closed form using its cofactors.
    distance = F.expr("""
        (z0 * z0 * (1 - r12 * r12) + z1 * z1 * (1 - r02 * r02) + z2 * z2 * (1 - r01 * r01)
         + 2 * z0 * z1 * (r02 * r12 - r01) + 2 * z0 * z2 * (r01 * r12 - r02) + 2 * z1 * z2 * (r01 * r02 - r12))
        / determinant""")
    return (
        lookup_join(
            valid_readings.withColumn("day", utc_day(TIME)),
            well_stats.filter("usable"),
            [WELL],
            spread_by="day",
            how="left",
        )
        .withColumns(z_scores)
        .select(*valid_readings.columns, distance.alias("score"))
        .withColumn("anomalous", (F.col("score") > ANOMALY_THRESHOLD).eqNullSafe(True))
    )


def operating_modes(lake: Lake, readings: DataFrame, num_modes: int = 6) -> DataFrame:
    """Return each well-hour's key sensor medians and ``mode_id``, the k-means cluster of the standardized values."""
    medians = {
        name: F.median(F.when(finite(name) >= 0, F.col(name))) for name in KEY_SENSORS
    }
    hourly_df = materialize(
        aggregate_by_hour(readings, **medians).dropna(), "well-hours"
    )
    means, stddevs = hourly_df.agg(
        *[F.array(*map(moment, KEY_SENSORS)) for moment in (F.avg, F.stddev_pop)]
    ).first()
    if means[0] is None:
        return hourly_df.withColumn("mode_id", F.lit(0))
    scales = [
        stddev if stddev > 1e-12 * mean else 1.0 for mean, stddev in zip(means, stddevs)
    ]
    z_score_exprs = [
        f"({name} - {mean}D) / {scale}D"
        for name, mean, scale in zip(KEY_SENSORS, means, scales)
    ]

    centroids = _fit_mode_centroids(hourly_df, z_score_exprs, num_modes)
    rows = [
        (mode_id, KEY_SENSORS, means, scales, centroid)
        for mode_id, centroid in enumerate(centroids)
    ]
    schema = "mode_id int, sensors array<string>, means array<double>, scales array<double>, centre array<double>"
    lake.gold(OPERATING_MODES).create_or_replace(
        create_small_df(lake.spark, rows, schema)
    )

    squared_distance_exprs = [
        " + ".join(
            f"pow({expr} - {coord}D, 2)" for expr, coord in zip(z_score_exprs, centroid)
        )
        for centroid in centroids
    ]
    distances = F.array(*map(F.expr, squared_distance_exprs))
    return hourly_df.withColumn(
        "mode_id", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def _fit_mode_centroids(
    hourly_df: DataFrame, z_score_exprs: list[str], num_modes: int
) -> list[list[float]]:
    """Fit k-means on the cell means of a fine grid, weighted by row count, so iterations never rescan the hourly data."""
    cell_mean = array_to_vector(
        F.array(*[F.expr(f"avg({expr})") for expr in z_score_exprs])
    )
    cell_key = [
        F.expr(f"floor({expr} * {GRID_CELLS_PER_STDDEV})") for expr in z_score_exprs
    ]
    cells = hourly_df.groupBy(*cell_key).agg(
        F.count("*").alias("weight"), cell_mean.alias("features")
    )
    cells = materialize(cells.select("weight", "features"), "mode-cells")

    def fit_kmeans(seed: int):
        return KMeans(
            k=num_modes,
            weightCol="weight",
            seed=seed,
            initSteps=3,
            maxIter=60,
            tol=3e-3,
        ).fit(cells)

    best_model = min(
        run_concurrently(hourly_df.sparkSession, fit_kmeans, range(KMEANS_RESTARTS)),
        key=lambda model: model.summary.trainingCost,
    )
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def build_daily_curves(readings: DataFrame, sensor: str = "temperatura") -> DataFrame:
    """Build a mean-centred ``curve`` of hourly medians for each well and UTC day with values in all 24 hours."""
    hourly_df = aggregate_by_hour(
        readings.filter(is_finite(sensor)), level=F.median(F.col(sensor))
    )
    hourly_medians = F.sort_array(F.collect_list(F.struct("hour_start", "level")))[
        "level"
    ]
    return (
        hourly_df.groupBy(WELL, utc_day("hour_start").alias("fecha"))
        .agg(hourly_medians.alias("levels"), F.avg("level").alias("mean"))
        .filter(F.array_size("levels") == 24)
        .select(
            WELL,
            "fecha",
            F.transform("levels", lambda value: value - F.col("mean")).alias("curve"),
        )
    )


def find_similar_days(readings: DataFrame, num_matches: int = 5) -> DataFrame:
    """Find each well-day's nearest neighbours among the days of other wells, by temperature curve."""
    points = (
        build_daily_curves(readings)
        .select(F.struct(WELL, "fecha"), WELL, "curve")
        .toDF("id", "group", "vector")
    )
    return nearest_in_other_groups(points, num_matches).selectExpr(
        "id.*",
        "rank AS match_rank",
        f"match.{WELL} AS match_pozo",
        "match.fecha AS match_fecha",
        "distance",
    )
