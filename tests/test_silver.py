"""Tests for run attribution, the time grid and interpolation, using hand-computed expected results."""

from pumplake.plans import silver
from pumplake.plans.attribution import RunPeriods
from tests.building import NAN, make_df, at_minute, collect_rows, make_runs_df

# Maps each well to its input readings and expected silver rows, both as (minute, value).
INTERPOLATION_CASES = {
    "ends stay null": (
        [(0, None), (10, 1.0), (40, 4.0), (50, None)],
        [(0, None), (10, 1.0), (20, 2.0), (30, 3.0), (40, 4.0), (50, None)],
    ),
    "first reading sets the grid": (
        [(3, 1.0), (10, 99.0), (23, 3.0), (38, 99.0)],
        [(3, 1.0), (13, 2.0), (23, 3.0), (33, None)],
    ),
    "nan is a value": (
        [(0, 1.0), (20, NAN), (30, 2.0)],
        [(0, 1.0), (10, "nan"), (20, "nan"), (30, 2.0)],
    ),
    "one reading is no series": ([(0, 1.0), (None, 2.0)], []),
    "repeats take positions": (
        [(0, 0.0), (10, None), (10, None), (20, 3.0)],
        [(0, 0.0), (10, 1.0), (10, 2.0), (20, 3.0)],
    ),
    "ties go by value": (
        [(0, 8.0), (0, 2.0), (20, 9.0), (20, 4.0)],
        [(0, 2.0), (0, 8.0), (10, 6.0), (20, 4.0), (20, 9.0)],
    ),
    "values carry across slices": (
        [(0, 0.0), *[(minute, None) for minute in range(10, 3000, 20)], (6000, 600.0)],
        [(minute, minute / 10) for minute in range(0, 6001, 10)],
    ),
}


def test_grid_and_interpolation(any_scale):
    rows = [
        (well, *reading)
        for well, (inputs, _) in INTERPOLATION_CASES.items()
        for reading in inputs
    ]
    readings_df = make_df(
        any_scale, "pozo string, ts timestamp, `Temp. de cabezal` double", rows
    ).repartition(3)
    result_df = silver.interpolate_readings(
        readings_df,
        make_runs_df(
            any_scale, [(well, None, 0, None) for well in INTERPOLATION_CASES]
        ),
    )
    assert collect_rows(result_df) == [
        (well, None, *row)
        for well, (_, expected) in INTERPOLATION_CASES.items()
        for row in expected
    ]


def test_reading_is_assigned_to_every_covering_run(any_scale):
    readings_df = make_df(
        any_scale,
        "pozo string, ts timestamp",
        [("7", minute) for minute in (None, -1, 0, 10, 25, 90_000)],
    )
    runs = [
        ("7", 1, 0, 10),
        ("7", 1, 0, 5),
        ("7", 2, 10, 20),
        ("7", 3, 30, None),
        ("7", 4, None, 50),
        ("07", 5, 0, 50),
    ]
    periods = RunPeriods.of(make_runs_df(any_scale, runs))
    distinct_matches = [(0, 1), (10, 1), (10, 2), (90_000, 3)]
    assert (
        collect_rows(periods.assign(readings_df), "ts", "numero_equipo")
        == distinct_matches
    )
    assert collect_rows(periods.pair(readings_df), "ts", "numero_equipo") == [
        (0, 1),
        *distinct_matches,
    ]


def test_stoppage_is_assigned_to_containing_runs(any_scale):
    intervals = [(0, 100), (90, 110), (50, None), (150, None), (None, 50), (5000, 20)]
    schema = "pozo string, categoria_principal string, categoria_secundaria string, fecha_inicio timestamp, "
    stoppages_df = make_df(
        any_scale,
        schema + "fecha_fin timestamp",
        [("7", "a", "b", *interval) for interval in intervals],
    )
    periods = RunPeriods.of(
        make_runs_df(any_scale, [("7", 1, 0, 100), ("7", 2, 100, None)])
    )
    actual = collect_rows(
        silver.stoppages_by_run(stoppages_df, periods),
        "fecha_inicio",
        "numero_equipo",
        "comentario",
    )
    assert actual == [(0, 1, None), (150, 2, None), (5000, 1, None), (5000, 2, None)]


def test_well_summary_uses_latest_run(spark):
    runs = [
        *[
            ("ended now", 1, 0, 900),
            ("ended now", 1, 0, 900),
            ("ended now", None, 50, 100),
        ],
        ("future", 1, 500, None),
        *[("tied", 2, 0, 10), ("tied", 1, 0, None)],
        *[("undated", 1, None, 101), ("undated", 2, 20, 30)],
    ]
    assert collect_rows(
        silver.summarize_wells(make_runs_df(spark, runs), as_of=at_minute(100))
    ) == [
        ("ended now", 50, 100, "inactivo", 2),
        ("future", 500, None, "activo", 1),
        ("tied", 0, 10, "inactivo", 2),
        ("undated", None, 101, "activo", 2),
    ]
