"""Tests for ML and approximate reports, validated against brute force or by accuracy on held-out wells."""

import os
import unicodedata
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest

from pumplake.models.stoppages import extract_distinct_words
from pumplake.reports import REPORTS
from tests.building import make_df, collect_rows
from tests.comparing import open_snapshot, stated

KEY_SENSORS = ["corriente", "presion", "temperatura"]
WELL_HOUR_KEY = ["pozo", "hour_start"]

ESTIMATES = [
    "approx_sensor_quantiles",
    "approx_reporting_wells",
    "trend_compression",
    "run_life_weibull",
    "reading_anomaly_scores",
    "operating_modes",
    "similar_well_days",
    "temperature_forecast",
    "virtual_temperature_sensor",
    "stoppage_risk_model",
    "remaining_run_life",
    "stoppage_cause_classifier",
]


class SnapshotResults:
    """Compute a snapshot's estimates concurrently and expose them and the reference SQL results as pandas DataFrames."""

    def __init__(self, spark, folder: str, pool: ThreadPoolExecutor):
        def run_report(name: str):
            return REPORTS[name](spark, folder).toArrow()

        self.folder = folder
        self._results = {name: pool.submit(run_report, name) for name in ESTIMATES}

    def result(self, name: str) -> pd.DataFrame:
        return self._results[name].result().to_pandas()

    def stated(self, name: str) -> pd.DataFrame:
        return stated(name, self.folder).to_pandas()

    def sql(self, query: str) -> pd.DataFrame:
        return open_snapshot(self.folder).sql(query).to_arrow_table().to_pandas()

    def hourly(self, sensor: str) -> pd.Series:
        medians = self.stated("hourly_medians")
        return (
            medians[medians.sensor == sensor]
            .set_index(WELL_HOUR_KEY)
            .level.sort_index()
        )


@pytest.fixture(
    scope="module",
    params=[*os.environ.get("ACCURACY_SAMPLES", "sf0.01").split(","), "dirty"],
)
def case(request, spark, strained, samples, dirty):
    session, snapshot_dir = (
        (strained, dirty)
        if request.param == "dirty"
        else (spark, str(samples / request.param))
    )
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield SnapshotResults(session, snapshot_dir, pool)


def pairwise_auc(positive_scores: pd.Series, negative_scores: pd.Series) -> float:
    """Return the AUC: the fraction of pairs in which the positive score is greater, counting ties as half."""
    ranks = (
        pd.concat([positive_scores, negative_scores])
        .rank()
        .iloc[: len(positive_scores)]
    )
    return (ranks.mean() - (len(positive_scores) + 1) / 2) / len(negative_scores)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(case):
    readings = case.stated("readings_in_run")
    pump_models = (
        readings.modelo_bomba.str.strip(" ")
        .str.lower()
        .fillna("")
        .replace("", "unknown")
    )
    result = case.result("approx_sensor_quantiles")
    assert (
        result.value_count.sum() == np.isfinite(readings.loc[:, "caudal":]).sum().sum()
    )
    for row in result.itertuples():
        values = readings[row.sensor][
            (pump_models == row.model) & np.isfinite(readings[row.sensor])
        ]
        assert len(values) == row.value_count
        for quantile, value in [(0.05, row.p05), (0.5, row.p50), (0.95, row.p95)]:
            assert (values == value).any()
            assert (values < value).mean() <= quantile + 0.005 and (
                values <= value
            ).mean() >= quantile - 0.005


def test_approx_well_counts_are_close_to_exact_counts(case):
    joined = case.result("approx_reporting_wells").merge(
        case.stated("reporting_wells"), "outer", ["fecha", "sensor"]
    )
    assert (joined.value_count_x == joined.value_count_y).all()
    for name in ("wells_day", "wells_30d"):
        assert (
            (joined[f"{name}_x"] - joined[f"{name}_y"]).abs()
            <= np.maximum(2, 0.05 * joined[f"{name}_y"])
        ).all()


def test_trend_compression_stays_within_one_degree_and_near_greedy_point_count(case):
    points = (
        case.stated("series_points")
        .query("sensor == 'temperatura'")
        .sort_values(["pozo", "ts"])
    )
    result = case.result("trend_compression").sort_values(["pozo", "ts"])
    assert result.temperatura.tolist() == points.valor.tolist()
    greedy_count = 0
    for _, series in result.groupby("pozo"):
        seconds = (series.ts - series.ts.iloc[0]).dt.total_seconds().to_numpy()
        values = series.temperatura.to_numpy()
        keep_mask = series.kept.to_numpy()
        assert keep_mask[0] and keep_mask[-1]
        assert (
            np.abs(
                np.interp(seconds, seconds[keep_mask], values[keep_mask]) - values
            ).max()
            <= 1 + 1e-9
        )
        start = 0
        greedy_count = greedy_count + min(len(seconds), 2)
        for end in range(2, len(seconds)):
            interpolated = np.interp(
                seconds[start:end], seconds[[start, end]], values[[start, end]]
            )
            if np.abs(interpolated - values[start:end]).max() > 1 + 1e-9:
                start, greedy_count = end - 1, greedy_count + 1
    assert result.kept.sum() <= 1.25 * greedy_count


def test_weibull_fits_solve_the_likelihood_equations(case):
    lifetimes = case.stated("run_lives")
    result = case.result("run_life_weibull").set_index("brand")
    assert sorted(result.index) == sorted(lifetimes.brand.unique())
    for brand, runs in lifetimes.groupby("brand"):
        fit = result.loc[brand]
        uncensored = runs.life[runs.is_pulled]
        assert (fit.runs, fit.pulled) == (len(runs), len(uncensored))
        assert np.isnan(fit["shape"]) == (uncensored.nunique() < 2)
        if uncensored.nunique() >= 2:
            cumulative_hazards = (runs.life / fit.scale_days) ** fit["shape"]
            assert cumulative_hazards.sum() == pytest.approx(len(uncensored), rel=1e-9)
            inverse_shape = (
                np.average(np.log(runs.life), weights=cumulative_hazards)
                - np.log(uncensored).mean()
            )
            assert inverse_shape * fit["shape"] == pytest.approx(1, rel=1e-9)
            assert np.exp(
                -((fit.median_life_days / fit.scale_days) ** fit["shape"])
            ) == pytest.approx(0.5)


def test_anomaly_scores_are_squared_mahalanobis_distances(case):
    result = case.result("reading_anomaly_scores")
    valid_predicate = " AND ".join(
        f"isfinite({name}) AND {name} > 0" for name in KEY_SENSORS
    )
    assert len(result) == len(
        case.sql(
            f"SELECT pozo FROM sensor_data WHERE ts IS NOT NULL AND {valid_predicate}"
        )
    )
    assert (result.anomalous == (result.score > 16.266)).all()
    for _, well in result.groupby("pozo"):
        values = well[KEY_SENSORS]
        if (
            len(well) < 30
            or values.nunique().min() == 1
            or np.linalg.det(values.corr()) < 1e-6
        ):
            assert well.score.isna().all()
        else:
            centred = (values - values.mean()).to_numpy()
            assert np.allclose(
                well.score,
                (centred @ np.linalg.inv(values.cov()) * centred).sum(axis=1),
                rtol=1e-9,
            )


def test_operating_mode_clusters_are_converged_and_near_optimal(case):
    result = case.result("operating_modes")
    points = (
        (result[KEY_SENSORS] - result[KEY_SENSORS].mean())
        / result[KEY_SENSORS].std(ddof=0)
    ).to_numpy()

    def compute_sq_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_cost(rng: np.random.Generator) -> float:
        sq_distances = ((points - rng.choice(points)) ** 2).sum(axis=1)[:, None]
        for _ in range(5):
            centroid = rng.choice(
                points, p=sq_distances.min(axis=1) / sq_distances.min(axis=1).sum()
            )
            sq_distances = np.column_stack(
                [sq_distances, ((points - centroid) ** 2).sum(axis=1)]
            )
        for _ in range(15):
            sq_distances = compute_sq_distances(sq_distances.argmin(axis=1))
        return sq_distances.min(axis=1).sum()

    assert result.mode_id.between(0, 5).all()
    labels = np.unique(result.mode_id, return_inverse=True)[1]
    assigned_sq_distances = compute_sq_distances(labels)[np.arange(len(points)), labels]
    assert (
        assigned_sq_distances <= compute_sq_distances(labels).min(axis=1)
    ).mean() >= 0.98
    assert assigned_sq_distances.sum() <= 1.25 * min(
        compute_kmeans_cost(np.random.default_rng(seed)) for seed in range(8)
    )


def test_similar_days_have_high_nearest_neighbour_recall(case):
    hourly = case.hourly("temperatura").reset_index()
    curves = hourly.pivot_table(
        "level", ["pozo", hourly.hour_start.dt.date], hourly.hour_start.dt.hour
    ).dropna()
    vectors = curves.sub(curves.mean(axis=1), axis=0).to_numpy()
    wells = curves.index.get_level_values(0)
    result = case.result("similar_well_days").sort_values("match_rank")
    assert len(result) == sum(min(5, (wells != well).sum()) for well in wells)
    hits = []
    for well_day, matches in result.groupby(["pozo", "fecha"]):
        distances = np.linalg.norm(
            vectors - vectors[curves.index.get_loc(well_day)], axis=1
        )
        match_indices = [
            curves.index.get_loc(match)
            for match in zip(matches.match_pozo, matches.match_fecha)
        ]
        assert (
            np.allclose(matches.distance, distances[match_indices])
            and matches.distance.is_monotonic_increasing
        )
        assert well_day[0] not in set(matches.match_pozo)
        hits += list(
            matches.distance
            <= np.sort(distances[wells != well_day[0]])[:5].max() + 1e-9
        )
    assert sum(hits) >= 0.9 * len(hits)


def test_forecast_beats_persistence_baseline(case):
    result = case.result("temperature_forecast").set_index(WELL_HOUR_KEY).sort_index()
    levels = case.hourly("temperatura")
    future_levels = levels.reindex(
        [(well, hour + pd.Timedelta(hours=3)) for well, hour in levels.index]
    )
    assert np.allclose(result.current_value, levels) and np.allclose(
        result.future_value, future_levels, equal_nan=True
    )
    assert np.isfinite(result.forecast).all()
    holdout = result[result.held_out].dropna()
    if len(holdout) >= 1000:
        errors = (
            holdout[["forecast", "current_value"]]
            .sub(holdout.future_value, axis=0)
            .abs()
            .median()
        )
        assert errors.forecast <= 0.9 * errors.current_value


def test_virtual_sensor_beats_constant_baseline(case):
    result = (
        case.result("virtual_temperature_sensor").set_index(WELL_HOUR_KEY).sort_index()
    )
    measured = case.hourly("temperatura").reindex(case.hourly("corriente").index)
    assert (
        np.allclose(result.measured, measured, equal_nan=True)
        and np.isfinite(result.estimated).all()
    )
    holdout = result[result.held_out].dropna()
    if len(holdout) >= 1000:
        baseline_error = (
            (holdout.measured - result.measured[~result.held_out].median())
            .abs()
            .median()
        )
        assert (
            holdout.measured - holdout.estimated
        ).abs().median() < baseline_error * (0.5 if len(holdout) >= 20_000 else 1)


def test_risk_is_higher_before_unplanned_stoppages(case):
    result = case.result("stoppage_risk_model").sort_values(WELL_HOUR_KEY)
    assert (
        result.label.tolist()
        == case.stated("risk_labels").sort_values(WELL_HOUR_KEY).label.tolist()
    )
    assert (
        result.risk.between(0, 1).all()
        and (result.held_out == result.pozo.str[-1].isin(list("012"))).all()
    )
    positives, negatives = (
        result.risk[result.held_out & (result.label == label)]
        for label in (True, False)
    )
    if min(len(positives), len(negatives)) >= 200:
        assert pairwise_auc(positives, negatives) >= 0.7


def test_predicted_remaining_life_is_shorter_near_end_of_run(case):
    sort_keys = ["pozo", "run_start", "fecha"]
    result, expected = (
        df.sort_values(sort_keys)
        for df in (case.result("remaining_run_life"), case.stated("days_left"))
    )
    assert np.allclose(result.days_left, expected.days_left, equal_nan=True)
    assert result.predicted_days.between(0, 1e6).all()
    holdout = result[result.held_out]
    near_end = holdout.predicted_days[holdout.days_left <= 7]
    not_near_end = holdout.predicted_days[~(holdout.days_left <= 7)]
    if min(len(near_end), len(not_near_end)) >= 25:
        assert pairwise_auc(not_near_end, near_end) >= 0.7


def test_classifier_predicts_stoppage_cause_from_comments(case):
    result = case.result("stoppage_cause_classifier")
    assert len(result) == len(
        case.sql("SELECT pozo FROM eventos WHERE comentario IS NOT NULL")
    )
    assert set(result.predicted_cause) <= set(result.cause[~result.held_out].dropna())
    holdout = result[result.held_out & result.cause.notna()]
    if len(holdout) >= 300:
        assert (holdout.cause == holdout.predicted_cause).mean() >= 0.7


def test_tokenization_ignores_case_whitespace_and_unicode_normalization_form(spark):
    comment = "Falla eléctrica, daño en el cable"
    variants = [comment, f"  {comment.upper()} ", unicodedata.normalize("NFD", comment)]
    actual = collect_rows(
        make_df(spark, "text string", zip(variants)).select(
            extract_distinct_words("text")
        )
    )
    assert actual == [(["falla", "electrica", "dano", "en", "el", "cable"],)] * 3
