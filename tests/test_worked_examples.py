"""Tests for reports on small datasets with hand-computed expected results."""

from datetime import date, datetime, timezone

import pyarrow.parquet as pq
import pytest

from pumplake.analytics import fleet, production
from pumplake.plans import dictionary, gold
from pumplake.reports import REPORTS
from pumplake.schema import GOLD_DOCUMENTS, SILVER_READINGS
from tests.building import NAN, make_df, at_minute, collect_rows, make_runs_df

FLOW_SCHEMA = "pozo string, ts timestamp, caudal double"
STOPPAGE_SCHEMA = "pozo string, fecha_inicio timestamp, fecha_fin timestamp, categoria_principal string"

# Synthetic oil field data. Times are minutes since 2023-08-24 00:00 local time.
RUNS = [
    ("1", 1, 0, 600),
    ("1", 2, 600, 1200),
    ("1", 3, 900, 1500),
    ("1", 4, 1560, 3000),
]
RUNS += [("1", 5, None, 9), ("2", 1, 9, 0)]
READINGS = [
    ("1", minute, value)
    for minute, value in [
        (None, 1.0),
        (-5, 1.0),
        (3, 2.0),
        (10, 4.0),
        (10, NAN),
        (10, 4.0),
    ]
]
READINGS += [
    ("1", 13, 7.0),
    ("1", 20, None),
    ("1", 20, 5.0),
    ("1", 30, 1.0),
    ("1", 700, 1.0),
]
STOPS = [
    ("1", 540, 600, "programado", " Falla"),
    ("1", 540, 600, "programado", "falla"),
    ("1", 600, 660, " NO programado", "arena"),
    ("1", 1380, 1560, "no programado", None),
    ("1", 100, None, None, None),
    ("1", 1530, 1520, None, None),
    ("3", 660, 720, "no programado", "falla"),
    ("3", None, 5, None, None),
]
AUGUST_START = date(2023, 8, 1)

EXPECTED_RESULTS = {
    "stoppage_episodes": [
        ("1", 540, 660, 3, True),
        ("1", 1380, 1560, 1, True),
        ("3", 660, 720, 1, True),
    ],
    "concurrent_stoppages_peak": [
        (date(2023, 8, 24), 1, 540),
        (date(2023, 8, 25), 1, 1440),
    ],
    "worst_wells_by_month": [
        (AUGUST_START, 1, "1", 5, 2),
        (AUGUST_START, 2, "3", 1, 1),
    ],
    "downtime_pareto": [
        (AUGUST_START, "arena", 1, 1, 1, 3, 1),
        (AUGUST_START, "falla", 2, 2, 2, 2, pytest.approx(5 / 6)),
        (AUGUST_START, "unknown", 1, 1, 3, 1, 0.5),
    ],
    "monthly_well_availability": [("1", AUGUST_START, 49, 4, pytest.approx(45 / 49))],
    "stoppages_unassigned": [
        ("1", None, None, 100, None, "unfinished"),
        ("1", None, None, 1530, 1520, "outside_runs"),
        ("1", "no programado", None, 1380, 1560, "outlasts_run"),
        ("3", None, None, None, 5, "no_start"),
        ("3", "no programado", "falla", 660, 720, "no_runs"),
    ],
    "run_interval_audit": [
        ("1", 1, 0, 600, "valid", 0, None),
        ("1", 2, 600, 1200, "valid", 1, 0),
        ("1", 3, 900, 1500, "valid", 1, 0),
        ("1", 4, 1560, 3000, "valid", 0, 3600),
        ("1", 5, None, 9, "undated", None, None),
        ("2", 1, 9, 0, "reversed", None, None),
    ],
    "pump_survival_curve": [
        ("unknown", 0, 4, 3, 0, pytest.approx(0.25)),
        ("unknown", 1, 1, 1, 0, 0),
    ],
    "duplicate_readings": [("1", 10, 3, 2, "caudal"), ("1", 20, 2, 2, "")],
    "readings_loss_audit": [("1", 11, 1, 1, 1, 6, 2)],
    "grid_phase_audit": [("1", 1, 5, 180, 2, 0, 3), ("1", 2, 1, 0, 1, 0, 1)],
    "resample_clock_mean": [
        ("1", *bucket)
        for bucket in [
            (-10, 1, 1),
            (0, 1, 2),
            (10, 4, 5),
            (20, 2, 5),
            (30, 1, 1),
            (700, 1, 1),
        ]
    ],
}


@pytest.fixture(scope="module")
def field(spark, tmp_path_factory) -> str:
    snapshot_dir = tmp_path_factory.mktemp("field")
    tables = {
        "sensor_data": make_df(spark, FLOW_SCHEMA, READINGS),
        "equipos": make_runs_df(spark, RUNS).selectExpr("*", "' ' AS marca_bomba"),
        "eventos": make_df(
            spark, f"{STOPPAGE_SCHEMA}, categoria_secundaria string", STOPS
        ),
    }
    for table_name, df in tables.items():
        pq.write_table(df.toArrow(), snapshot_dir / f"{table_name}.parquet")
    return str(snapshot_dir)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_matches_expected_results(spark, field, name):
    assert collect_rows(REPORTS[name](spark, field)) == EXPECTED_RESULTS[name]


def test_daily_volumes_handle_25_hour_dst_day(spark):
    def make_ts(day: int, hour: int) -> datetime:
        return datetime(2022, 10, day, hour, tzinfo=timezone.utc)

    rates = [
        (make_ts(28, 2), 9.0),
        (make_ts(30, 3), 12.0),
        (make_ts(30, 3), 36.0),
        (make_ts(30, 9), -999.0),
        (make_ts(30, 9), NAN),
    ]
    rates += [(make_ts(31, 3), 0.0), (make_ts(31, 7), 50.0), (None, 1.0)]
    assert collect_rows(
        production.compute_daily_volumes(
            make_df(spark, FLOW_SCHEMA, [("1", *rate) for rate in rates])
        )
    ) == [
        ("1", date(2022, 10, 29), 2, 2, pytest.approx(2), pytest.approx(2)),
        ("1", date(2022, 10, 30), 25, 22, pytest.approx(22), pytest.approx(24)),
        ("1", date(2022, 10, 31), 1, 0, 0, pytest.approx(24)),
    ]


def test_deferred_volumes_handle_boundaries_ties_and_missing_rate(spark):
    flows = [
        ("1", -1451, 999.0),
        ("1", -1450, 10.0),
        ("1", -10, 38.0),
        ("1", -5, 0.0),
        ("1", 0, 999.0),
        ("2", 0, 48.0),
    ]
    stoppages = [
        ("1", 0, 60, None),
        ("1", 60, 120, "No programado "),
        ("2", 9000, 9060, ""),
    ]
    stoppages += [("2", 1, 2, ""), ("3", 0, 6, "")]
    deferred_df = production.compute_deferred_volumes(
        make_df(spark, STOPPAGE_SCHEMA, stoppages), make_df(spark, FLOW_SCHEMA, flows)
    )
    assert collect_rows(deferred_df) == [
        ("1", 0, 120, True, 2, -10, 24, 2, 1),
        ("2", 1, 2, False, pytest.approx(1 / 60), 0, 48, pytest.approx(1 / 30), 3),
        ("2", 9000, 9060, False, 1, 0, 48, 2, 1),
        ("3", 0, 6, False, 0.1, None, None, None, None),
    ]


def test_reliability_metrics_do_not_overflow_with_many_duplicate_runs(spark):
    runs_df = make_runs_df(spark, [("1", 1, 0, 600)] * 6000).selectExpr(
        "*", "'a' marca_bomba", "'b' modelo_bomba"
    )
    rollup_df = fleet.compute_reliability_metrics(
        runs_df,
        make_df(spark, STOPPAGE_SCHEMA, [("1", 0, 120, "no programado")]),
        at_minute(1000),
    )
    fleet_metrics = collect_rows(
        rollup_df.filter("level = 'fleet'"),
        "runs",
        "exposure_hours",
        "mtbf_hours",
        "mttr_hours",
    )
    assert fleet_metrics == [(6000, 60_000, 10, 2)]


def test_gold_tables_and_data_dictionary_handle_sensors_named_like_timestamp_column(
    spark, lake
):
    readings_df = make_df(
        spark,
        "pozo string, numero_equipo long, ts timestamp, ts__alt1 double",
        [("1", 1, 0, NAN)],
    )
    silver_df = lake.silver(SILVER_READINGS).create_or_replace(
        readings_df.selectExpr("*", "double(null) AS Timestamp")
    )
    coverage_df, documents_df = gold.write_tables(lake, silver_df)
    assert collect_rows(coverage_df, "sensor") == [("timestamp",), ("ts",)]
    assert collect_rows(documents_df, "content") == [("2023-08-24 00:00 | ts: nan",)]

    lake.silver(SILVER_READINGS).create_or_replace(silver_df.union(silver_df))
    dictionary_df = dictionary.build_data_dictionary(
        lake, [("silver", SILVER_READINGS), ("gold", GOLD_DOCUMENTS)]
    )
    column_stats = collect_rows(
        dictionary_df, "column_name", "data_type", "tests", "row_count", "null_count"
    )
    assert {
        ("Timestamp", "double", None, 2, 2),
        ("id", "string", "not_null,unique", 1, 0),
    } < set(column_stats)
    descriptions = set(
        collect_rows(dictionary_df, "table_description", "column_description")
    )
    assert len(descriptions) == 10 and all(map(all, descriptions))
