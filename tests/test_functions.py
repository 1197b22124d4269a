"""Tests for column expressions."""

from datetime import date
from random import Random

from pyspark.sql import functions as F

from pumplake.functions.clock import (
    HOUR,
    day_start,
    elapsed_micros,
    local_day,
    periods,
    format_local_time,
)
from pumplake.functions.columns import resolve_column_names, delivered_name
from pumplake.functions.formatting import decimal_text
from pumplake.functions.parsing import is_number, parse_instant
from pumplake.sources.deliveries import table_of, well_of
from tests.building import INF, NAN, make_df, collect_rows


def apply_to_values(spark, data_type, values, column_fn):
    """Apply ``column_fn`` to a column of ``values`` and return the results in input order."""
    df = make_df(spark, f"place long, value {data_type}", enumerate(values))
    return [
        result
        for _, result in collect_rows(
            df.select("place", column_fn(F.col("value")).alias("result"))
        )
    ]


def test_doubles_are_formatted_as_shortest_decimal(spark):
    rng = Random(1)
    values = [
        0.0,
        -0.0,
        41.0,
        1e-4,
        9.9e-5,
        1e-3,
        1e7,
        1e16,
        2e23,
        5e-324,
        1.7976931348623157e308,
        NAN,
        INF,
        -INF,
    ]
    values += [2.0**power for power in range(-60, 70)]
    values += [
        rng.uniform(-10, 10) * 10.0 ** rng.randrange(-20, 16) for _ in range(3000)
    ]
    assert apply_to_values(spark, "double", [*values, None], decimal_text) == [
        *map(repr, values),
        "null",
    ]


def test_parse_instant_requires_strict_format_with_utc_offset(any_scale):
    cases = {
        "2023-08-24 00:10:00-06:00": 10,
        "2023-08-24 00:10:00-0600": 10,
        "2023-08-24 06:10:00+00": 10,
        "2023-08-24T00:10:00-06:00": None,
        "2023-08-24 00:10:00": None,
        "2023-08-24 00:10:00Z": None,
        "2023-08-24 00:10:00.5-06:00": None,
        "2023-08-24 00:10:00-06:00\n": None,
        "2023-02-30 00:10:00-06:00": None,
        "2023-08-24 24:00:00-06:00": None,
    }
    assert apply_to_values(any_scale, "string", cases, parse_instant) == list(
        cases.values()
    )


def test_parse_instant_accepts_t_separator_when_allowed(spark):
    texts = [
        "2023-08-24T00:10:00-06:00",
        "2023-08-24 00:10:00-06:00",
        "2023-08-24t00:10:00-06:00",
    ]
    assert apply_to_values(
        spark, "string", texts, lambda text: parse_instant(text, allow_t=True)
    ) == [10, 10, None]


def test_is_number_accepts_only_decimal_literals_and_nan(spark):
    valid = ["1", "-1.", "+.5", "1E-3", "NaN"]
    invalid = ["", " 1", "1,5", "inf", "nan", "1d", "0x1", "1e", "."]
    assert (
        apply_to_values(spark, "string", [*valid, *invalid], is_number)
        == [True] * 5 + [False] * 9
    )


def test_table_and_well_are_extracted_from_file_name(spark):
    names = ["CAMPO-007_all.csv", "BEC_CAMPO-x_all.csv", "Eventos_CAMPO-1_all.csv"]
    names += ["old/CAMPO-1_all.csv", "CAMPO-1_all.csv.tmp"]
    assert apply_to_values(spark, "string", names, table_of) == [
        "sensor_data",
        "equipos",
        "eventos",
        None,
        None,
    ]
    assert apply_to_values(spark, "string", names, well_of) == [
        "007",
        None,
        "1",
        None,
        None,
    ]
    assert apply_to_values(
        spark, "string", ["SUR.2-5_all.csv"], lambda name: well_of(name, field="SUR.2")
    ) == ["5"]


def test_local_time_repeats_an_hour_when_dst_ends(any_scale):
    zone = "America/Mexico_City"
    texts = [f"2022-10-30 0{hour}:30:00+00" for hour in (4, 6, 7)]
    local_times = apply_to_values(
        any_scale,
        "string",
        texts,
        lambda text: format_local_time(parse_instant(text), zone),
    )
    days = apply_to_values(
        any_scale, "string", texts, lambda text: local_day(parse_instant(text), zone)
    )
    day_lengths = apply_to_values(
        any_scale,
        "date",
        days,
        lambda day: elapsed_micros(day_start(day, zone), day_start(day + 1, zone)),
    )
    assert local_times == ["2022-10-29 23:30", "2022-10-30 01:30", "2022-10-30 01:30"]
    assert days == [date(2022, 10, 29), date(2022, 10, 30), date(2022, 10, 30)]
    assert day_lengths == [24 * HOUR, 25 * HOUR, 25 * HOUR]


def test_periods_uses_floor_division_for_negative_values(spark):
    assert apply_to_values(
        spark, "long", [-11, -10, -1, 0, 19], lambda value: periods(value, 10)
    ) == [-2, -1, -1, 0, 1]


def test_colliding_headers_resolve_to_unique_column_names():
    names = ["Presion", "presion", "pozo", "_at", "", "nuevo", "x__alt1"]
    columns = resolve_column_names(
        names, existing=["pozo", "presion"], reserved=["pozo"]
    )
    assert (columns["presion"], columns["nuevo"]) == ("presion", "nuevo")
    assert (
        len({column.lower() for column in [*columns.values(), "pozo", "_at"]})
        == len(names) + 2
    )
    assert [delivered_name(columns[name]) for name in names] == names
    assert (
        resolve_column_names(names, existing=columns.values(), reserved=["pozo"])
        == columns
    )
