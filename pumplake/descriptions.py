"""Table and column descriptions published to the catalog."""

from pyspark.sql.types import DoubleType, StructField

from pumplake import schema
from pumplake.functions.columns import delivered_name

TABLE_DESCRIPTIONS = {
    schema.READINGS: "Every record of the loaded readings files, typed, with the file that it came from.",
    schema.RUNS: "Every record of the loaded pump installation files, typed, with the file that it came from.",
    schema.STOPPAGES: "Every record of the loaded stoppage files, typed, with the file that it came from.",
    schema.LEDGER: "The names of the files loaded so far.",
    schema.SILVER_READINGS: "Each pump run's readings on a 10-minute grid, with the gaps interpolated.",
    schema.SILVER_CATALOG: "The sensors of every pump run that has silver readings.",
    schema.SILVER_RUNS: "Each pump installation with its status.",
    schema.SILVER_STOPPAGES: "Each stoppage with the pump run that wholly contains it.",
    schema.SILVER_WELLS: "Each well with its latest pump run and its number of pumps.",
    schema.GOLD_COVERAGE: "The sensors of each pump run that have enough valid values after interpolation.",
    schema.GOLD_DOCUMENTS: "One text per pump run and local day, listing the values of its well-covered sensors.",
}

COLUMN_DESCRIPTIONS = {
    schema.WELL: "The well's number as text; leading zeros matter.",
    schema.RUN_NUMBER: "The number of the pump run within its well.",
    schema.TIME: "The instant that the values refer to.",
    schema.RUN_START: "When the pump went into operation.",
    schema.RUN_END: "When the pump was pulled; null while it is installed.",
    schema.STOP_START: "When the pump stopped.",
    schema.STOP_END: "When the pump was restarted; null if that was not reported.",
    "id_ingestion": "The identifier of the load of the row's file.",
    "source_file": "The name of the file that the row came from.",
    "ingestion_timestamp": "When the file was loaded.",
    "caudal": "Flow, as a volume per 24 hours.",
    "corriente": "Motor current in amperes; zero while the pump stands.",
    "frecuencia": "Drive frequency in hertz.",
    "presion": "Pressure at the pump's intake.",
    "presion_descarga": "Pressure at the pump's discharge.",
    "temperatura": "Motor temperature in degrees Celsius.",
    "vibracion": "How strongly the pump vibrates.",
    "voltaje": "Motor voltage in volts.",
    "sensor": "The name of a column of the readings; 'timestamp' stands for their time.",
    "total_registros": "The run's number of silver rows.",
    "registros_validos": "The number of those rows in which the sensor is not null.",
    "porcentaje_valido": "The valid share of the rows, from 0 to 1, rounded to three places.",
    "id": "The document's key: well, run and day, as in 139-5-20230824.",
    "content": "One line per instant and sensor, with the local time and the value.",
    "fecha": "The calendar day on the field's clocks.",
}


def describe_table(table: str) -> str | None:
    return TABLE_DESCRIPTIONS.get(table)


def describe_column(table: str, column: StructField) -> str | None:
    """Return a column's description. Non-standard sensors are described by their name in the source files."""
    is_sensor = (
        table in (schema.READINGS, schema.SILVER_READINGS)
        and column.dataType == DoubleType()
    )
    if is_sensor and column.name not in schema.STANDARD_SENSORS:
        return f"The values of the sensor that the readings files call '{delivered_name(column.name)}'."
    return COLUMN_DESCRIPTIONS.get(column.name)
