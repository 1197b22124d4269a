"""Tests for audits and reports on boundary values, ties and nulls, using synthetic rows and hand-computed results.

Times are minutes since 2023-08-24 00:00 local time. All readings and stoppages belong to well 1.
"""

from datetime import date, datetime, timezone

import pyarrow.parquet as pq
import pytest
from pytest import approx

from pumplake.reports import REPORTS
from tests.building import (
    INF,
    NAN,
    make_deliveries_df,
    make_df,
    collect_rows,
    make_runs_df,
)

MINUTES_PER_DAY = 1440
SOURCE_FILE = "CAMPO-1_all.csv"
OPEN_RUN = [("1", 1, 0, None)]


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a report on a snapshot of the given rows and collects all or selected ``columns``."""

    def run_report(
        name,
        readings=(),
        *,
        sensors="caudal",
        runs=OPEN_RUN,
        stoppages=(),
        ledger=(),
        files=(),
        columns="",
    ):
        sensor_schema = ", ".join(f"{sensor} double" for sensor in sensors.split())
        stoppage_schema = (
            "fecha_inicio timestamp, fecha_fin timestamp, categoria_principal string"
        )
        source_exprs = ["'1' AS pozo", f"'{SOURCE_FILE}' AS source_file"]
        detail_exprs = ["'' AS categoria_secundaria", "'' AS comentario"]
        tables = {
            "sensor_data": make_df(
                spark, f"ts timestamp, {sensor_schema}", readings
            ).selectExpr("*", *source_exprs),
            "equipos": make_runs_df(spark, runs).selectExpr(
                "*", "' Acme' AS marca_bomba", "'runs.csv' AS source_file"
            ),
            "eventos": make_df(
                spark, stoppage_schema, [(*stoppage, None) for stoppage in stoppages]
            ).selectExpr("*", *source_exprs, *detail_exprs),
            "ingested_files": make_df(spark, "file_name string", zip(ledger)),
            "landing_files": make_deliveries_df(spark, files),
        }
        for table_name, df in tables.items():
            pq.write_table(df.toArrow(), tmp_path / f"{table_name}.parquet")
        return collect_rows(REPORTS[name](spark, str(tmp_path)), *columns.split())

    return run_report


def test_profile_includes_null_timestamps_and_summarizes_finite_values(report):
    readings = [(0, 1), (None, 3), (10, 5), (20, None), (30, NAN), (40, -INF)]
    assert report("sensor_profile", readings) == [
        ("1", "caudal", 1, 2, 3, 1, 5, 3, approx(2))
    ]


def test_flatline_requires_twelve_equal_nonzero_points(report):
    values = [5] * 12 + [6] * 11 + [0] * 12
    readings = [
        *((10 * index, value) for index, value in enumerate(values)),
        (50, 4),
        (55, NAN),
        (120, 6),
    ]
    assert report("sensor_flatlines", readings) == [("1", "caudal", 0, 110, 12, 5)]


def test_spike_requires_five_points_on_each_side(report):
    readings = [*enumerate([1, 2, 3, 4, 5, 100, 6, 7, 8, 9, 10, -999]), (5, 6)]
    assert report("sensor_spikes", readings) == [("1", "caudal", 5, 100, 6, 3)]


def test_masked_outlier_is_removed_in_next_iteration(report):
    readings = [(None, value) for value in [*[10] * 20, 20, 1000, 0]]
    assert report("sensor_normal_band", readings, sensors="corriente") == [
        ("1", "corriente", 22, 20, 10, 10, 10)
    ]


def test_trend_includes_run_boundaries_and_excludes_idle_readings(report):
    readings = [
        (0, 10),
        (720, 0),
        (MINUTES_PER_DAY, 12),
        (2 * MINUTES_PER_DAY, 14),
        (2 * MINUTES_PER_DAY + 1, 99),
    ]
    runs = [("1", None, 0, 2 * MINUTES_PER_DAY)] * 2
    trends = report("sensor_trends", readings, sensors="corriente", runs=runs)
    assert trends == [("1", None, "corriente", 3, 12, approx(2))]


def test_correlation_is_null_for_constant_sensor(report):
    readings = [(0, 1, 1, 7), (0, 2, 3, 7), (None, 3, 2, 7), (10, NAN, 9, None)]
    assert report(
        "sensor_correlations", readings, sensors="caudal corriente presion"
    ) == [
        ("1", "caudal", "corriente", 3, approx(0.5)),
        ("1", "caudal", "presion", 3, None),
        ("1", "corriente", "presion", 3, None),
    ]


def test_speed_change_point_requires_gain_above_two(report):
    readings = [
        (30, 51),
        *(
            (60 * hour, value)
            for hour, value in enumerate([49, 50, 50, 0, 60, 60, 60, 61, 61, 61])
        ),
    ]
    periods = report("speed_change_points", readings, sensors="frecuencia")
    assert periods == [("1", 0, 120, 3, 50), ("1", 240, 540, 6, 60.5)]


def test_interpolates_only_gaps_up_to_one_hour(report):
    interpolated = report(
        "interpolate_gap_limited",
        [(5, 0), (5, 2), (65, 7), (126, 9), (130, 4)],
        columns="ts caudal",
    )
    assert interpolated == [
        *((minute, approx(0.5 + minute / 10)) for minute in range(10, 70, 10)),
        (130, 4),
    ]


def test_rolling_window_excludes_reading_exactly_one_day_old(report):
    readings = [
        (minute, value, None, None)
        for minute, value in [
            (0, 40),
            (MINUTES_PER_DAY - 1, 20),
            (MINUTES_PER_DAY, 30),
            (MINUTES_PER_DAY, NAN),
        ]
    ]
    assert report(
        "rolling_sensor_stats", readings, sensors="corriente presion temperatura"
    ) == [
        ("1", *stats, *[None] * 4)
        for stats in [
            (0, 1, 40, 40),
            (MINUTES_PER_DAY - 1, 2, 30, 40),
            (MINUTES_PER_DAY, 3, 25, 30),
        ]
    ]


def test_25_hour_dst_day_has_150_grid_points(report):
    day_start = datetime(2022, 10, 30, 5, tzinfo=timezone.utc)
    day_end = datetime(2022, 10, 31, 6, tzinfo=timezone.utc)
    assert report(
        "daily_sensor_stats",
        [(day_start, 0), (day_end, 150)],
        runs=[("1", 1, day_start, None)],
    ) == [
        ("1", 1, date(2022, 10, 30), "caudal", 150, 0, 149, 74.5, 74.5),
        ("1", 1, date(2022, 10, 31), "caudal", 1, 150, 150, 150, 150),
    ]


def test_stoppage_interval_includes_start_and_excludes_end(report):
    stoppages = [(10, 30), (5, 20), (5, 20), (0, None)]
    columns = "ts caudal stopped stopped_since"
    flagged = report(
        "silver_readings_stop_flag",
        [(0, 1), (30, 4)],
        stoppages=stoppages,
        columns=columns,
    )
    assert flagged == [
        (0, 1, False, None),
        (10, 2, True, 5),
        (20, 3, True, 10),
        (30, 4, False, None),
    ]


def test_gap_is_not_explained_by_adjacent_stoppage(report):
    gaps = report(
        "reading_gaps",
        [(minute, None) for minute in (-90, 0, 30, 61, 200)],
        stoppages=[(61, 70), (20, 30), (40, 40)],
    )
    assert gaps == [("1", 1, 30, 61, 1860, False), ("1", 1, 61, 200, 8340, True)]


def test_flags_unreported_idle_period_of_30_minutes(report):
    readings = [
        (0, 0),
        (30, 0.5),
        (40, 0),
        (40, 1),
        (50, 0),
        (80, 0),
        (111, 0),
        (140, 0),
    ]
    idle_periods = report(
        "unreported_stoppages",
        readings,
        sensors="corriente",
        stoppages=[(80, 90), (20, 10), (0, None)],
    )
    assert idle_periods == [("1", 0, 30, 2)]


def test_lookback_window_covers_one_day_and_excludes_stoppage_start(report):
    readings = [
        (-1, 99),
        (0, 1),
        (MINUTES_PER_DAY - 10, 6),
        (MINUTES_PER_DAY - 10, 2),
        (MINUTES_PER_DAY - 5, NAN),
        (MINUTES_PER_DAY, 99),
    ]
    lookback_stats = report(
        "readings_before_stoppage",
        readings,
        stoppages=[
            (MINUTES_PER_DAY, None),
            (MINUTES_PER_DAY, MINUTES_PER_DAY + 5),
            (None, 5),
        ],
    )
    assert lookback_stats == [
        ("1", MINUTES_PER_DAY, "caudal", 3, 3, MINUTES_PER_DAY - 10, 6)
    ]


def test_pump_change_compares_two_half_open_24_hour_windows(report):
    readings = [
        (559, 99),
        (560, 1),
        (1999, 4),
        (2000, 99),
        (2100, 7),
        (3539, 9),
        (3539, 9),
        (3540, 99),
    ]
    effects = report(
        "pump_change_effect", readings, runs=[("1", 1, 0, 2000), ("1", 2, 2100, None)]
    )
    assert effects == [("1", 2100, "caudal", 2000, 2, 2.5, 3, 9)]


def test_unplanned_stoppage_links_to_same_and_previous_day_documents(report):
    readings = [(-MINUTES_PER_DAY - 10, 1), (20, 1)]
    runs = [("1", 1, -2 * MINUTES_PER_DAY, MINUTES_PER_DAY)]
    stoppages = [
        (10, 20, " No programado"),
        (10, 30, "no programado"),
        (15, 20, "programado"),
    ]
    columns = "fecha_inicio days_before line_count null_lines"
    linked_documents = report(
        "stoppage_context_documents",
        readings,
        runs=runs,
        stoppages=stoppages,
        columns=columns,
    )
    assert linked_documents == [(10, 0, 3, 0), (10, 1, 144, 0)]


def test_well_is_counted_once_on_pump_change_day(report):
    runs = [
        ("1", 1, 5 * MINUTES_PER_DAY, 6 * MINUTES_PER_DAY),
        ("1", 2, 6 * MINUTES_PER_DAY + 5, None),
        ("2", 1, 6 * MINUTES_PER_DAY, 7 * MINUTES_PER_DAY - 1),
        ("3", 1, 9, 0),
    ]
    assert report("active_fleet_by_day", runs=runs) == [
        (date(2023, 8, 29), "acme", 1, 1, 0),
        (date(2023, 8, 30), "acme", 2, 2, 2),
        (date(2023, 8, 31), "acme", 1, 0, 0),
    ]


def test_coverage_counts_nan_as_measured_and_edge_nulls_as_missing(report):
    readings = [(0, None), (10, 1), (25, 9), (40, NAN), (60, 2), (70, None)]
    assert report("sensor_coverage_measured", readings) == [
        ("1", 1, "caudal", 8, 3, 3, 2, 2, 3 / 8)
    ]


def test_duplicate_run_row_causes_duplicate_reading_keys(report):
    runs = [("1", 1, 0, 10), ("1", 1, 0, 10), ("2", None, 0, None)]
    assert report(
        "check_primary_keys", [(0, 1)], runs=runs, ledger=["a", "a", "A"]
    ) == [
        ("equipos_silver", None, "1", 1, None, None, 2, False),
        ("equipos_silver", None, "2", None, None, None, 1, True),
        ("ingested_files", "a", None, None, None, None, 2, False),
        ("lecturas_silver", None, "1", 1, 0, None, 2, False),
    ]


def test_ledger_reconciliation_reports_each_file_status(report):
    files = [
        (name, "")
        for name in (SOURCE_FILE, SOURCE_FILE, "CAMPO-2_all.csv", "CAMPO-x_all.csv")
    ]
    assert report(
        "ledger_reconciliation",
        [(0, 1)] * 3,
        ledger=[SOURCE_FILE, "gone.csv"],
        files=files,
    ) == [
        (SOURCE_FILE, True, 3, 2, "loaded"),
        ("CAMPO-2_all.csv", False, 0, 1, "waiting"),
        ("CAMPO-x_all.csv", False, 0, 1, "stray"),
        ("gone.csv", True, 0, 0, "recorded_empty"),
        ("runs.csv", False, 1, 0, "unrecorded"),
    ]


def test_schema_drift_reports_added_sensor_only_for_wells_with_readings(report):
    files = [
        (SOURCE_FILE, 'corriente,timestamp,"gas, libre"'),
        ("CAMPO-01_all.csv", "timestamp,corriente"),
        (SOURCE_FILE, "gas"),
    ]
    columns = "delivery_id sensor change"
    drift = report(
        "landing_schema_drift",
        [(0, NAN, None)],
        sensors="caudal corriente",
        files=files,
        columns=columns,
    )
    assert drift == [
        (0, "caudal", "dropped"),
        (0, "corriente", "added"),
        (0, "gas, libre", "unknown"),
    ]


def test_timestamp_requires_valid_date_space_separator_and_utc_offset(report):
    invalid_timestamps = [
        "2023-08-24T00:00:00-06",
        "2023-02-29 00:00:00-06",
        "2023-08-24 00:00:00",
        " 2023-08-24 00:00:00-06",
    ]
    csv_text = "\n".join(
        [
            "a,timestamp",
            "1,2023-08-24 00:00:00-0600",
            "1,",
            "1",
            "",
            *(f"1,{cell}" for cell in invalid_timestamps),
        ]
    )
    columns = "column_name record_count empty_cells bad_cells first_bad_cell"
    assert report(
        "landing_date_errors", files=[(SOURCE_FILE, csv_text)], columns=columns
    ) == [("timestamp", 7, 2, 4, invalid_timestamps[0])]


def test_redelivery_diff_ignores_equivalent_formats_and_duplicates(report):
    records = ["06:00:00+00:00,1e0", "00:10:00-06,NaN", "00:20:00-06,", "00:40:00-06,5"]
    csv_text = "\n".join(
        ["timestamp,caudal", *(f"2023-08-24 {record}" for record in records)]
    )
    stored_readings = [(0, 1), (0, 1), (10, NAN), (20, 3), (30, 4), (None, 9)]
    assert report(
        "redelivery_diff",
        stored_readings,
        files=[(SOURCE_FILE, "timestamp"), (SOURCE_FILE, csv_text)],
    ) == [
        (SOURCE_FILE, 20, "changed", 1, 1),
        (SOURCE_FILE, 30, "removed", 1, 0),
        (SOURCE_FILE, 40, "added", 0, 1),
    ]
