"""Generate a small snapshot with many data quality issues. All data, including the corrupted files, is synthetic.

The readings span the end of daylight saving time at the oil field (2022-10-30) and the following month boundary.
"""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from pumplake.schema import STANDARD_SENSORS
from tests.building import INF, NAN

START = datetime(2022, 10, 29, 20, tzinfo=timezone.utc)
EPOCH_MINUTE = (datetime(1970, 1, 1, tzinfo=timezone.utc) - START) / timedelta(
    minutes=1
)
MINUTES_PER_DAY = 1440

TEXT = pa.string()
INSTANT = pa.timestamp("us", "UTC")
LONG = pa.int64()
DOUBLE = pa.float64()
LINEAGE_TYPES = {
    "id_ingestion": TEXT,
    "source_file": TEXT,
    "ingestion_timestamp": INSTANT,
}

# Well -> (offset from START in minutes, sampling interval in minutes, number of readings).
SERIES = {
    "107": (0, 100 / 60, 700),
    "7": (3, 10, 260),
    "007": (0, 20, 190),
    "12": (60, 5, 200),
    "30": (0, 10, 40),
    "55": (EPOCH_MINUTE - 47, 10, 14),
    "63": (0, 10, 1),
}

# (well, equipment number, pump brand, start, end), with times in minutes from START.
RUNS = [
    ("107", 1, "Acme", -400 * MINUTES_PER_DAY, 500),
    ("107", 2, " ACME ", 500, None),
    ("7", 1, "Bolt", -40 * MINUTES_PER_DAY, 903),
    ("7", 1, "Bolt", -40 * MINUTES_PER_DAY, 903),
    ("7", 2, None, 1000, 1900),
    ("7", 2, "", 1800, 2200),
    ("7", None, "Bolt", 2100, None),
    ("007", 1, "Acme", -90 * MINUTES_PER_DAY, -30 * MINUTES_PER_DAY),
    ("007", 2, "Acme", 0, 600),
    ("007", 2, "Acme", 2400, 400 * MINUTES_PER_DAY),
    ("007", 3, "Cobra", 700, 700),
    ("007", 4, "Cobra", 1500, 900),
    ("12", 1, "Cobra", None, 300),
    ("12", 2, "Cobra", 100.0001, None),
    ("41", 1, "Bolt", -3 * MINUTES_PER_DAY, 35 * MINUTES_PER_DAY),
    ("41", 2, "Bolt", 380 * MINUTES_PER_DAY, None),
    ("55", 1, "Acme", EPOCH_MINUTE - 60, EPOCH_MINUTE + 90),
    ("63", 1, "Acme", -10, 5),
]

READING_HEADER = "timestamp,corriente,temperatura\n"
RUN_HEADER = (
    "numero_equipo,marca_bomba,fecha_entrada_operacion,fecha_salida_operacion\n"
)
STOP_HEADER = "categoria_principal,fecha_paro,fecha_reinicio,comentario\n"
FILES = [
    ("CAMPO-7_all.csv", READING_HEADER + "2022-10-29 20:03:00+00:00,1,2\n"),
    (
        "CAMPO-7_all.csv",
        READING_HEADER
        + "2022-10-29 15:03:00-05:00,41,\n2022-10-29 15:43:00-0500,4.5e1,NaN\n,1,1\n",
    ),
    ("CAMPO-007_all.csv", READING_HEADER + "2022-10-29 20:00:00+00,err,1\n"),
    ("CAMPO-12_all.csv", READING_HEADER),
    (
        "CAMPO-30_all.csv",
        READING_HEADER
        + "2022-10-29 20:00:00+00:00,5,6\n2022-10-29 20:30:00+00:00,.5,\n" * 2,
    ),
    (
        "CAMPO-80_all.csv",
        '\N{BYTE ORDER MARK}"Fuga, mA",timestamp,Temp. (°C),presion\r\n\r\n'
        "0.00002,2022-10-30 01:30:00-05:00,1,1e16\r\n"
        '"7",2022-10-30 01:30:00-06:00,-0.5,12345678\r\n'
        "8,2022-10-30T02:00:00-06:00\r\n9,2022-02-30 00:00:00-06:00,,\r\n9, 2022-10-30 02:00:00,,",
    ),
    ("CAMPO-81_all.csv", ""),
    ("CAMPO-81_all.csv", READING_HEADER + "2022-10-29 20:00:00+00:00,1,2\n"),
    ("CAMPO-81_all.csv", READING_HEADER + "2022-10-29 20:00:00+00:00,1,2,3\n"),
    ("CAMPO-82_all.csv", "timestamp,a,a\n"),
    ("CAMPO-83_all.csv", "hora,corriente\nx,1\n"),
    ("CAMPO-8x_all.csv", READING_HEADER),
    ("campo-84_all.csv", READING_HEADER),
    ("viejo/CAMPO-85_all.csv", READING_HEADER),
    (
        "BEC_CAMPO-80_all.csv",
        RUN_HEADER + "1,Acme,2022-01-01T00:00:00-06,2022-10-30 07:00:00\n,Bolt,,\n",
    ),
    (
        "BEC_CAMPO-30_all.csv",
        RUN_HEADER
        + "4, Bolt ,2022-01-01 00:00:00-0600\n4,Cobra,2022-10-29T20:00:00+00:00,\n",
    ),
    ("BEC_CAMPO-107_all.csv", RUN_HEADER + "2,Acme,2022-10-30 09:00:00+00:00,\n"),
    ("BEC_CAMPO-41_all.csv", RUN_HEADER + "1.5,Acme,,\n"),
    (
        "Eventos_CAMPO-80_all.csv",
        STOP_HEADER
        + 'programado,2022-10-30T01:00:00-06:00,," dijo ""ya"",\nC:\\x "\nx,ayer',
    ),
    ("Eventos_CAMPO-81_all.csv", STOP_HEADER + 'programado,,,"cortado a la mi'),
    (
        "Eventos_CAMPO-12_all.csv",
        "fecha_reinicio,fecha_paro\n,2022-10-30 01:00:00-06:00\n",
    ),
]
LEDGER = [
    "CAMPO-107_all.csv",
    "CAMPO-7_all.csv",
    "CAMPO-12_all.csv",
    "BEC_CAMPO-107_all.csv",
    "CAMPO-99_all.csv",
]

PAYLOADS = [
    {"timestamp": "2022-10-29 14:00:00-06:00", "corriente": 1},
    {"timestamp": "2022-01-01 00:00:00-06:00", "corriente": 40.5, "presion": None},
    {
        "timestamp": "2022-01-01 06:00:00+00",
        "corriente": "41.5",
        "voltaje": "NaN",
        "Fuga, mA": 2e-5,
    },
    {"timestamp": "2022-01-01T00:10:00-06:00", "Corriente": 3},
    {"timestamp": "2022-01-01 00:20:00-06:00", "caudal": "sin dato"},
    {"timestamp": 5, "caudal": [1]},
    {"vibracion": True},
    {},
]
BROKEN_PAYLOADS = [
    None,
    "",
    "[]",
    "7",
    '{"corriente": 1',
    '{"corriente": 1} {}',
    "{'corriente': 1}",
]


def write(output_dir: Path, with_rows: bool = True) -> str:
    """Write the snapshot's six tables to ``output_dir`` as Parquet and return its path."""
    rng = Random(7)
    tables = {
        "sensor_data": (
            {
                "pozo": TEXT,
                "ts": INSTANT,
                **dict.fromkeys(STANDARD_SENSORS, DOUBLE),
                **LINEAGE_TYPES,
            },
            _with_lineage(rng, "", _readings(rng)),
        ),
        "equipos": (
            {
                "pozo": TEXT,
                "numero_equipo": LONG,
                **dict.fromkeys(["modelo_bomba", "marca_bomba", "modelo_motor"], TEXT),
                **dict.fromkeys(
                    ["fecha_entrada_operacion", "fecha_salida_operacion"], INSTANT
                ),
                "profundidad_m": DOUBLE,
                **LINEAGE_TYPES,
            },
            _with_lineage(rng, "BEC_", _generate_runs(rng)),
        ),
        "eventos": (
            {
                **dict.fromkeys(
                    ["pozo", "categoria_principal", "categoria_secundaria"], TEXT
                ),
                **dict.fromkeys(["fecha_inicio", "fecha_fin"], INSTANT),
                "comentario": TEXT,
                **LINEAGE_TYPES,
            },
            _with_lineage(rng, "Eventos_", _generate_stoppages(rng)),
        ),
        "ingested_files": (
            {"file_name": TEXT, "ingestion_timestamp": INSTANT},
            [(name, START) for name in LEDGER],
        ),
        "landing_files": (
            {
                "delivery_id": LONG,
                "file_name": TEXT,
                "arrived_at": INSTANT,
                "csv_text": TEXT,
            },
            [(i, name, _at(i // 2), text) for i, (name, text) in enumerate(FILES)],
        ),
        "legacy_readings": (
            {
                "id_ingestion": TEXT,
                "pozo": TEXT,
                "ingestion_timestamp": INSTANT,
                "source_file": TEXT,
                "raw_data": TEXT,
            },
            _generate_legacy_readings(rng),
        ),
    }
    for name, (columns, rows) in tables.items():
        rng.shuffle(rows)
        records = [dict(zip(columns, row, strict=True)) for row in rows if with_rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _at(minutes: float | None) -> datetime | None:
    return (
        None
        if minutes is None
        else START + timedelta(milliseconds=round(minutes * 60_000))
    )


def _with_lineage(rng: Random, prefix: str, rows: list[tuple]) -> list[tuple]:
    """Append lineage columns, spreading each well's rows over several ingestion dates.

    Rows for well 55 deliberately get the source file name of well 7.
    """
    file_names = [
        f"{prefix}CAMPO-{'7' if well == '55' else well}_all.csv" for well, *_ in rows
    ]
    return [
        (*row, "load", name, _at(rng.randrange(5, 9) * MINUTES_PER_DAY))
        for row, name in zip(rows, file_names)
    ]


def _readings(rng: Random) -> list[tuple]:
    rows = []
    for well, (start, interval, count) in SERIES.items():
        for i in range(count):
            if 70 <= i % 150 < 70 + 75 / interval or (i and rng.random() < 0.05):
                continue
            minute = start + i * interval
            rows.append((well, _at(minute), *_values(rng, well, i)))
            if i and rng.random() < 0.12:
                extra_row = (
                    well,
                    _at(rng.choice([minute, minute, minute, minute + 0.501, None])),
                    *_values(rng, well, i),
                )
                rows.append(rng.choice([rows[-1], extra_row, extra_row]))
    return [*rows, ("107", _at(EPOCH_MINUTE + 20), *_values(rng, "107", 0))]


def _values(rng: Random, well: str, reading_idx: int) -> list[float | None]:
    values = {
        name: round(30 + 14 * i + rng.gauss(0, 1), 1)
        for i, name in enumerate(STANDARD_SENSORS)
    }
    values["frecuencia"] += 3 * (reading_idx // 90)
    if 20 <= reading_idx % 130 < 45:
        values["corriente"] = 0.0
    if reading_idx % 60 >= 48:
        values["temperatura"] += 31
    if 100 <= reading_idx < 190:
        values["presion"] = 71.5
    for name in values:
        if rng.random() < 0.12:
            values[name] = rng.choice(
                [*[None] * 8, NAN, INF, -INF, -999.0, 400.0, 2.5e-5]
            )
    missing_by_well = {
        "107": "caudal" if 60 < reading_idx < 500 else "",
        "7": "voltaje",
        "007": "vibracion" if reading_idx > 9 else "",
    }
    return [
        None if name == missing_by_well.get(well) else value
        for name, value in values.items()
    ]


def _generate_runs(rng: Random) -> list[tuple]:
    return [
        (
            well,
            number,
            rng.choice(["P-1", " p-1", "P-2", None]),
            brand,
            "M",
            _at(start),
            _at(end),
            1500.0,
        )
        for well, number, brand, start, end in RUNS
    ]


def _generate_stoppages(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(90):
        well, start = (
            rng.choice(["107", "107", "7", "007", "12", "30", "41"]),
            rng.randrange(-10, 180) * 20,
        )
        end = start + rng.choice(
            [
                -700,
                0,
                20,
                20,
                40,
                40,
                60,
                100,
                300,
                45 * MINUTES_PER_DAY if well == "41" else 0.5,
            ]
        )
        bounds = rng.choice([*[(start, end)] * 8, (None, end), (start, None)])
        category = rng.choice(["programado", "no programado", " No Programado", None])
        cause = rng.choice(
            ["falla eléctrica", " Falla Eléctrica", "mantenimiento", "", None]
        )
        comment = rng.choice([cause, "sin\nnota"])
        rows += [(well, category, cause, *map(_at, bounds), comment)] * rng.choice(
            [1, 1, 2]
        )
    for first_start, wells in [
        (4000, ["7", "12"]),
        (5000, ["12", "41"]),
        (6000, ["30", "99"]),
    ]:
        for start in (first_start, first_start + 100, first_start + 200):
            rows += [
                (
                    well,
                    "no programado",
                    "red",
                    _at(start),
                    _at(start + 30),
                    "cayó la red",
                )
                for well in wells
            ]
    return rows


def _generate_legacy_readings(rng: Random) -> list[tuple]:
    payloads = [*map(json.dumps, PAYLOADS * 4), *BROKEN_PAYLOADS * 2]
    return [
        (
            f"row-{i}",
            rng.choice(["107", "107", "7", None]),
            _at(rng.choice([0, 1, None])),
            None,
            payload,
        )
        for i, payload in enumerate(payloads)
    ]
