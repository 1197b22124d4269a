"""Tests for exports: serial numbers, the SQL database and JSON envelopes."""

import json
import math

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pumplake.plans import legacy, queries
from pumplake.schema import STANDARD_SENSORS
from pumplake.sources.database import open_database
from tests.building import NAN, make_df, collect_rows
from tests.comparing import stated


@pytest.fixture
def database(spark):
    with open_database(spark) as db:
        yield db


def test_append_deduplicates_rows_from_retried_tasks(spark, database):
    df = make_df(
        spark, "id long, note string, value double", [(1, None, 0.1), (2, "b", NAN)]
    )
    database.append("readings", df.union(df), ["id"])
    stored_df = database.query('SELECT * FROM "readings"')
    assert collect_rows(stored_df) == [
        (1, None, 0.1, None),
        (2, "b", None, '{"value":"NaN"}'),
    ]


def test_staged_load_handles_large_input(spark, database):
    df = spark.range(30_000).selectExpr(
        "string(id % 7) AS well", "timestamp_seconds(id) AS ts"
    )
    database.append("readings", df, ["well", "ts"])
    assert collect_rows(
        database.query('SELECT COUNT(*) AS "stored" FROM "readings"')
    ) == [(30_000,)]


def test_key_conflict_fails_load_without_inserting_rows(spark, database):
    database.append("readings", make_df(spark, "id long", [(1,)]), ["id"])
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.append(
            "readings", make_df(spark, "id long", [(0,), (1,), (2,)]), ["id"]
        )
    assert collect_rows(database.query('SELECT * FROM "readings"')) == [(1,)]


def test_json_envelopes_round_trip_readings(spark, dirty):
    def to_payload(reading: dict) -> dict:
        payload = {
            name: reading[name]
            for name in STANDARD_SENSORS
            if reading[name] is not None
        }
        payload = {
            name: value if math.isfinite(value) else json.dumps(value)
            for name, value in payload.items()
        }
        return (
            {**payload, "timestamp": f"{reading['ts']:%Y-%m-%d %H:%M:%S}+00:00"}
            if reading["ts"]
            else payload
        )

    def to_comparable(row: dict, payload: dict, member_count: int) -> tuple:
        return (
            row["pozo"],
            str(row["ts"]),
            row["source_file"],
            json.dumps(payload, sort_keys=True),
            member_count,
        )

    envelopes = queries.readings_json_envelope(spark, dirty).toArrow().to_pylist()
    readings = pq.read_table(f"{dirty}/sensor_data.parquet").to_pylist()
    actual = [
        to_comparable(row, json.loads(row["raw_data"]), row["member_count"])
        for row in envelopes
    ]
    assert sorted(actual) == sorted(
        to_comparable(row, to_payload(row), len(to_payload(row))) for row in readings
    )


def test_json_number_overflowing_double_parses_as_infinity(spark):
    payloads = [
        '{"a": 1e400}',
        '{"a": -1e400}',
        '{"a": "Infinity"}',
        r'{"a": "\"Infinity\""}',
    ]
    parsed_df = legacy.parse_envelopes(
        make_df(spark, "pozo string, raw_data string", zip("1234", payloads))
    )
    assert collect_rows(
        parsed_df.select("pozo", "status", *legacy.sensor_values({"a": "a"}))
    ) == [
        ("1", "ok", math.inf),
        ("2", "ok", -math.inf),
        ("3", "bad_value", None),
        ("4", "bad_value", None),
    ]
