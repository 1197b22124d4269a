"""End-to-end CLI tests, from CSV files on disk to gold documents, with hand-computed expected results."""

import pytest

from pumplake.cli import main
from pumplake.reports import REPORTS
from tests.building import collect_rows

READINGS_CSV = """timestamp,Corriente de entrada,presion
2023-07-31 12:00:00-06:00,1.0,1
2023-08-23 23:40:00-06:00,8.0,
2023-08-23 23:55:00-06:00,99.0,99
2023-08-24 00:00:00-06:00,9.0,100
2023-08-24 00:30:00-06:00,10.5,130
not a date,5.0,5
"""
RUNS_CSV = """numero_equipo,modelo_bomba,marca_bomba,modelo_motor,fecha_entrada_operacion,fecha_salida_operacion
4,P-100,Acme,M-1,2023-08-01T00:00:00-06:00,2023-08-23T23:40:00-06:00
5,P-200,Acme,M-2,2023-08-23 23:40:00-06:00,
"""
STOPPAGES_CSV = """categoria_principal,categoria_secundaria,fecha_paro,fecha_reinicio,comentario
programado,mantenimiento,2023-08-10T08:00:00-06:00,2023-08-10T12:00:00-06:00,inside the old run
no programado,falla,2023-08-23 20:00:00-06:00,2023-08-24 02:00:00-06:00,across the pump change
no programado,falla,2023-08-15 08:00:00-06:00,,unfinished in the old run
no programado,falla,2023-08-25 08:00:00-06:00,,unfinished in the open run
"""


@pytest.fixture
def drop(tmp_path):
    landing_dir = tmp_path / "buzón de entrada"
    (landing_dir / "old").mkdir(parents=True)
    for prefix, text in {
        "": READINGS_CSV,
        "BEC_": RUNS_CSV,
        "Eventos_": STOPPAGES_CSV,
        "old/": READINGS_CSV,
    }.items():
        (landing_dir / f"{prefix}SUR-139_all.csv").write_text(text, encoding="utf-8")
    return landing_dir


def test_daily_refresh_and_report_commands_end_to_end(spark, tmp_path, drop):
    lake_args = [
        "--lake",
        str(tmp_path / "lake"),
        "--namespace",
        "daily_",
        "--refreshable",
    ]
    source_args = ["--drop", str(drop), "--field", "SUR"]
    assert main(["daily", *lake_args, *source_args, "--as-of", "2023-09-01"]) == 0
    assert collect_rows(spark.table("daily_silver.lecturas_silver")) == [
        ("139", 5, -20, 8.0, None),
        ("139", 5, -10, 8.5, None),
        ("139", 5, 0, 9.0, 100.0),
        ("139", 5, 10, 9.5, 110.0),
        ("139", 5, 20, 10.0, 120.0),
        ("139", 5, 30, 10.5, 130.0),
    ]
    assert collect_rows(
        spark.table("daily_silver.eventos_silver"), "numero_equipo", "comentario"
    ) == [
        (4, "inside the old run"),
        (5, "unfinished in the open run"),
    ]
    assert collect_rows(spark.table("daily_silver.pozos_silver")) == [
        ("139", -20, None, "activo", 2)
    ]
    documents = dict(
        collect_rows(spark.table("daily_gold.document_chunks"), "id", "content")
    )
    assert list(documents) == ["139-5-20230823", "139-5-20230824"]
    assert documents["139-5-20230823"] == (
        "2023-08-23 23:40 | Corriente de entrada: 8.0\n2023-08-23 23:50 | Corriente de entrada: 8.5"
    )

    corrected_csv = (
        "timestamp,presion\n2023-08-24 23:50:00-06:00,1\n2023-08-25 00:00:00-06:00,2\n"
    )
    (drop / "SUR-139_all.csv").write_text(corrected_csv)
    (drop / "BEC_SUR-139_all.csv").write_text(
        RUNS_CSV.replace("\n4,", "\n3,").rstrip() + "2023-08-26 00:00:00-06:00\n"
    )
    assert main(["refresh", *lake_args, *source_args]) == 0
    assert collect_rows(
        spark.table("daily_silver.equipos_silver"), "numero_equipo"
    ) == [(3,), (5,)]
    assert collect_rows(
        spark.table("daily_silver.eventos_silver"), "numero_equipo"
    ) == [(3,)]
    assert collect_rows(spark.table("daily_silver.pozos_silver"), "estado_actual") == [
        ("inactivo",)
    ]
    assert collect_rows(spark.table("daily_gold.document_changes"), "id", "action") == [
        ("139-5-20230823", "delete"),
        ("139-5-20230824", "update"),
        ("139-5-20230825", "insert"),
    ]
    assert collect_rows(spark.table("daily_gold.document_chunks"), "content") == [
        ("2023-08-24 23:50 | presion: 1.0",),
        ("2023-08-25 00:00 | presion: 2.0",),
    ]
    assert collect_rows(spark.table("daily_gold.sensor_cobertura_real"), "sensor") == [
        ("presion",),
        ("timestamp",),
    ]

    bronze_path = str(tmp_path / "lake" / "bronze")
    output_path = str(tmp_path / "profile")
    assert (
        main(
            [
                "report",
                "--name",
                "sensor_profile",
                "--snapshot",
                bronze_path,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    means = dict(collect_rows(spark.read.parquet(output_path), "sensor", "mean_value"))
    assert means == {"Corriente de entrada": None, "presion": 1.5}


def test_watch_command_ingests_new_files(spark, tmp_path, drop):
    lake_args = ["--lake", str(tmp_path / "lake"), "--namespace", "watched_"]
    assert main(["watch", *lake_args, "--drop", str(drop), "--field", "SUR"]) == 0
    assert collect_rows(
        spark.table("watched_bronze.load_log"), "file_name", "rows_loaded"
    ) == [
        ("BEC_SUR-139_all.csv", 2),
        ("Eventos_SUR-139_all.csv", 4),
        ("SUR-139_all.csv", 6),
    ]

    (drop / "SUR-140_all.csv").touch()
    assert main(["watch", *lake_args, "--drop", str(drop), "--field", "SUR"]) == 0
    rejected_df = spark.table("watched_bronze.load_log").filter("outcome = 'broken'")
    assert collect_rows(rejected_df, "file_name", "problem") == [
        ("SUR-140_all.csv", "no_header")
    ]


def test_list_command_prints_every_report(capsys):
    assert main(["list"]) == 0
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(REPORTS)
