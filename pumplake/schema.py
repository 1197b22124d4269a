"""Table names, column names and constants shared by all layers of the lake.

The published tables use the oil field's Spanish terminology: a *pozo* is a well, an *equipo* is the period one
pump is installed in a well (a *run*), *lecturas* are readings and *eventos* are stoppages.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from pumplake.functions.columns import delivered_name

FIELD_NAME = "CAMPO"
FIELD_ZONE = "America/Mexico_City"

WELL = "pozo"
RUN_NUMBER = "numero_equipo"
RUN_KEY = [WELL, RUN_NUMBER]
TIME = "ts"

RUN_START = "fecha_entrada_operacion"
RUN_END = "fecha_salida_operacion"
RUN_COLUMNS = [
    *RUN_KEY,
    "modelo_bomba",
    "marca_bomba",
    "modelo_motor",
    RUN_START,
    RUN_END,
]

STOP_START = "fecha_inicio"
STOP_END = "fecha_fin"

LINEAGE_COLUMNS = ["id_ingestion", "source_file", "ingestion_timestamp"]

READINGS = "sensor_data"
RUNS = "equipos"
STOPPAGES = "eventos"
LEDGER = "ingested_files"

SILVER_READINGS = "lecturas_silver"
SILVER_CATALOG = "sensor_coverage_silver"
SILVER_RUNS = "equipos_silver"
SILVER_STOPPAGES = "eventos_silver"
SILVER_WELLS = "pozos_silver"

GOLD_COVERAGE = "sensor_cobertura_real"
GOLD_DOCUMENTS = "document_chunks"

# Sensors in a standard installation. Any additional sensors in source files are added as new columns.
STANDARD_SENSORS = [
    "caudal",
    "corriente",
    "frecuencia",
    "presion",
    "presion_descarga",
    "temperatura",
    "vibracion",
    "voltaje",
]

# Current threshold in amperes, below which a pump is considered idle.
IDLE_CURRENT = 1.0


def sensor_columns(readings: DataFrame) -> list[str]:
    """Return the sensor columns of a wide readings table (numeric columns except the run number), sorted by name."""
    numeric_columns = [
        field.name
        for field in readings.schema
        if isinstance(field.dataType, NumericType)
    ]
    return sorted(
        (name for name in numeric_columns if name != RUN_NUMBER), key=delivered_name
    )
