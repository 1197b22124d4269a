"""Tests for parsing CSV files using each file's own header. The corrupt files are synthetic."""

import csv
import io
from random import Random

from pumplake.sources import csv_files
from pumplake.sources.deliveries import (
    READING_FILES,
    STOPPAGE_FILES,
    identify_deliveries,
)
from tests.building import make_deliveries_df, collect_rows

READINGS = "CAMPO-1_all.csv"
RUNS = "BEC_CAMPO-1_all.csv"
STOPPAGES = "Eventos_CAMPO-1_all.csv"
RUN_HEADER = "fecha_entrada_operacion,fecha_salida_operacion,numero_equipo\n"


def test_rejects_entire_invalid_file_with_reason(spark):
    cases = [
        (READINGS, "timestamp,a", None),
        (READINGS, '\n\r\n"timestamp",a,b\nx,"1.5",""\n\nx\n,,\n', None),
        (READINGS, "", "no_header"),
        (READINGS, "\r\n\n", "no_header"),
        (READINGS, 'timestamp,a,"a"\n', "repeated_header_name"),
        (READINGS, "Timestamp,a\n", "missing_date_column"),
        (READINGS, '"timestamp,a\n', "open_quote"),
        (READINGS, 'timestamp,a\n"x,1\n', "open_quote"),
        (READINGS, "timestamp,a\nx,1,\n", "record_too_long"),
        (READINGS, "timestamp,a\nx,1\nx,1 \n", "bad_sensor_value"),
        (READINGS, 'a,timestamp\n"1,5",x\n', "bad_sensor_value"),
        (RUNS, RUN_HEADER + ",,-3\n,,007\n,,0\n", None),
        (
            RUNS,
            RUN_HEADER + f",,{2**63 - 1}\n,,{-(2**63)}\n,,+00{10**18}\n,,{9 * 10**18}",
            None,
        ),
        (RUNS, RUN_HEADER + f",,{2**63}", "bad_run_number"),
        (RUNS, RUN_HEADER + ",,3.0\n", "bad_run_number"),
        (RUNS, RUN_HEADER + ",," + "9" * 20, "bad_run_number"),
        (STOPPAGES, "fecha_paro,comentario\n", "missing_date_column"),
        (STOPPAGES, 'fecha_paro,fecha_reinicio,comentario\n,,tubo de 3" roto\n', None),
    ]
    parsed = csv_files.parse_files(
        identify_deliveries(
            make_deliveries_df(spark, [(name, text) for name, text, _ in cases])
        )
    )
    assert collect_rows(parsed, "delivery_id", "problem") == [
        (index, case[2]) for index, case in enumerate(cases)
    ]


def test_columns_are_matched_by_name(spark):
    texts = [
        "timestamp,a,b\n2023-08-24 00:10:00-06:00,1,2\nnever,3",
        "\N{BYTE ORDER MARK}c.d,b,timestamp\r\nNaN,,2023-08-24 00:20:00-06:00\r\n",
    ]
    files = csv_files.parse_valid_files(
        make_deliveries_df(spark, [(READINGS, text) for text in texts])
    )
    sensors = {name: (name, "double") for name in ("a", "b", "c.d")}
    assert collect_rows(
        csv_files.parse_typed_records(files, READING_FILES, ["delivery_id"], sensors)
    ) == [
        (0, 0, 10, 1.0, 2.0, None),
        (0, 1, None, 3.0, None, None),
        (1, 0, 20, None, None, "nan"),
    ]


def test_comments_round_trip_through_csv_writer(spark, monkeypatch):
    monkeypatch.setattr(csv_files, "CHUNK_RECORDS", 7)
    rng = Random(3)
    comments = [
        "".join(rng.choices(' ,"\n\\aé', k=rng.randrange(9))) for _ in range(300)
    ]
    comments += ["una\r\nnota", '"larga", ' * 20_000]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [
            ["fecha_paro", "comentario", "fecha_reinicio"],
            *[["", comment, ""] for comment in comments],
        ]
    )
    files = csv_files.parse_valid_files(
        make_deliveries_df(spark, [(STOPPAGES, buffer.getvalue())])
    )
    records = csv_files.parse_typed_records(files, STOPPAGE_FILES, [])
    assert collect_rows(records, "_record", "comentario") == [
        (index, comment or None) for index, comment in enumerate(comments)
    ]
