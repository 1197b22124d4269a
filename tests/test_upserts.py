"""Tests that jobs upserting into stored tables are idempotent. The corrupted payloads are synthetic."""

from pumplake.plans import current_runs, legacy
from pumplake.schema import READINGS
from pumplake.sources.snapshot import Snapshot
from tests.building import make_deliveries_df, make_df, collect_rows

RAW_RECORD_SCHEMA = "id_ingestion string, pozo string, ingestion_timestamp timestamp, source_file string, raw_data string"
RAW_RECORDS = [
    (
        "first",
        "7",
        0,
        "old.csv",
        '{"timestamp": "2023-08-24 00:10:00-06:00", "Fuga, mA": 1}',
    ),
    (
        "corrected",
        "7",
        5,
        None,
        '{"timestamp": "2023-08-24 06:10:00+00:00", "Fuga, mA": "2"}',
    ),
    ("cut off", "7", 9, "old.csv", '{"timestamp": "2023-08-24 00:10:00-06:00", "Fu'),
]


def test_migration_keeps_new_sensors_and_quarantines_malformed_json(spark, lake):
    legacy.migrate(lake, make_df(spark, RAW_RECORD_SCHEMA, RAW_RECORDS))
    migrated_df, quarantined_df = (
        lake.bronze(name).published() for name in (legacy.MIGRATED, legacy.QUARANTINE)
    )
    assert collect_rows(migrated_df, "id_ingestion", "ts", "Fuga, mA") == [
        ("corrected", 10, 2.0),
        ("first", 10, 1.0),
    ]
    assert collect_rows(quarantined_df) == [(*RAW_RECORDS[2], "bad_json")]


def test_backfill_inserts_latest_correction_once(spark, dirty):
    snapshot = Snapshot(spark, dirty)
    raw_df = make_df(spark, RAW_RECORD_SCHEMA, RAW_RECORDS)
    lake = snapshot.branch()
    assert collect_rows(legacy.backfill(lake, raw_df), "id_ingestion", "versions") == [
        ("corrected", 2)
    ]
    assert legacy.backfill(lake, raw_df).isEmpty()
    stored_df = lake.bronze(READINGS).published()
    assert stored_df.count() == snapshot.readings.count() + 1
    assert collect_rows(
        stored_df.filter("id_ingestion = 'corrected'"), "Fuga, mA", "source_file"
    ) == [(2.0, "legacy_readings")]


def test_replaying_older_delivery_does_not_overwrite_newer_data(spark, lake, empty):
    file_name = "BEC_CAMPO-7_all.csv"
    header = (
        "numero_equipo,marca_bomba,fecha_entrada_operacion,fecha_salida_operacion\n"
    )
    older_df = make_deliveries_df(
        spark, [(file_name, header + "1,Acme\n2,Acme\n,Bolt\n")]
    )
    newer_df = make_deliveries_df(
        spark, [(file_name, header + "2,Cobra\n2,\n")], first_id=1
    )
    current_runs.initialize(lake, Snapshot(spark, empty).runs)
    for deliveries_df in (older_df, newer_df, older_df):
        current_runs.apply_deliveries(lake, deliveries_df)
    current_rows = collect_rows(
        current_runs.get_current_runs_table(lake).published(),
        "numero_equipo",
        "marca_bomba",
        "delivery_id",
    )
    assert current_rows == [(1, "Acme", 0), (2, None, 1)]
    assert collect_rows(
        lake.silver(current_runs.UNNUMBERED_RUNS).read(), "marca_bomba"
    ) == [("Bolt",)]
