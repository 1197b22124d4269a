"""Test helpers for creating small DataFrames and collecting their rows."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pumplake.sources.deliveries import DELIVERY_SCHEMA

NAN, INF = float("nan"), float("inf")

# Midnight on 2023-08-24 in the oil field's local time zone.
MIDNIGHT = datetime(2023, 8, 24, 6, tzinfo=timezone.utc)


def at_minute(minutes: float | None) -> datetime | None:
    """Return the timestamp ``minutes`` minutes after ``MIDNIGHT``."""
    return None if minutes is None else MIDNIGHT + timedelta(minutes=minutes)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from the given rows. Timestamps may be given as minutes after ``MIDNIGHT``."""
    arrow_schema, rows = to_arrow_schema(StructType.fromDDL(schema)), list(rows)
    columns = []
    for index, field in enumerate(arrow_schema):
        values = [row[index] for row in rows]
        if pa.types.is_timestamp(field.type):
            values = [
                value if isinstance(value, datetime) else at_minute(value)
                for value in values
            ]
        columns.append(pa.array(values, field.type))
    return spark.createDataFrame(pa.table(columns, schema=arrow_schema))


def make_runs_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a pump runs DataFrame from (well, run number, start, end) rows."""
    schema = "pozo string, numero_equipo long, fecha_entrada_operacion timestamp, fecha_salida_operacion timestamp"
    return make_df(spark, schema, rows)


def make_deliveries_df(
    spark: SparkSession, files: Iterable[tuple[str, str]], first_id: int = 0
) -> DataFrame:
    """Create a deliveries DataFrame from (file name, content) pairs, with arrival times one minute apart."""
    rows = [
        (delivery_id, name, delivery_id, content)
        for delivery_id, (name, content) in enumerate(files, first_id)
    ]
    return make_df(spark, DELIVERY_SCHEMA, rows)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first. Timestamps become minutes after ``MIDNIGHT``; NaN becomes 'nan'."""

    def normalize_value(value):
        if isinstance(value, datetime):
            return (value.astimezone(timezone.utc) - MIDNIGHT) / timedelta(minutes=1)
        return "nan" if value != value else value

    arrow_table = df.toArrow()
    rows = [
        tuple(
            normalize_value(row[name]) for name in columns or arrow_table.column_names
        )
        for row in arrow_table.to_pylist()
    ]
    return sorted(
        rows,
        key=lambda row: [
            (value is not None, isinstance(value, str), value) for value in row
        ],
    )
