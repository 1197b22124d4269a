"""Reshape sensor data from wide to long format, and replicate rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumplake.functions.columns import delivered_name, finite_sql, named

# Rows are replicated in chunks of this size to avoid exploding a single huge array.
_REPEAT_CHUNK = 65_536


def sensor_names(columns: Sequence[str]) -> Column:
    """Return an array column of the reported sensor names for ``columns``."""
    return F.lit([delivered_name(column) for column in columns]).cast("array<string>")


def to_long(
    wide_df: DataFrame, id_columns: Sequence[str], sensors: Sequence[str]
) -> DataFrame:
    """Unpivot the sensor columns into ``sensor`` and ``valor``, preserving null values."""
    if not sensors:
        return (
            wide_df.select(*id_columns)
            .selectExpr("*", "string(null) AS sensor", "double(null) AS valor")
            .filter("false")
        )
    values = [
        named(sensor).cast("double").alias(delivered_name(sensor)) for sensor in sensors
    ]
    return wide_df.unpivot(list(id_columns), values, "sensor", "valor")


def aggregate_sensors(
    df: DataFrame, keys: Sequence[str], sensors: Sequence[str], **measures: str
) -> DataFrame:
    """Group by ``keys`` and return one row per group and ``sensor``, with that sensor's ``measures``.

    Each measure is a SQL aggregate template: ``{value}`` is the sensor's column, ``{finite}`` its finite values
    and ``{index}`` its position in ``sensors``. Aggregating before unpivoting scans the table once and shuffles
    one row per group, regardless of the number of sensors.
    """
    value_columns = [f"_value{index}" for index in range(len(sensors))]

    def build_struct_sql(index: int, value_column: str) -> str:
        fields = [
            f"{measure} AS {name}"
            for name, measure in {"_index": "{index}", **measures}.items()
        ]
        return f"struct({', '.join(fields)})".format(
            index=index, value=value_column, finite=finite_sql(value_column)
        )

    # With no sensors, a null placeholder defines the result schema and is then filtered out.
    structs = [
        build_struct_sql(index, value_column)
        for index, value_column in enumerate(value_columns or ["double(null)"])
    ]
    return (
        df.withColumnsRenamed(dict(zip(sensors, value_columns)))
        .groupBy(*keys)
        .agg(F.expr(f"array({', '.join(structs)}) AS _figures"))
        .selectExpr(*keys, "inline(_figures)")
        .filter(f"_index < {len(sensors)}")
        .select(
            *keys, F.get(sensor_names(sensors), "_index").alias("sensor"), *measures
        )
    )


def repeat_rows(df: DataFrame, count_sql: str, index_column: str) -> DataFrame:
    """Repeat each row ``count_sql`` times (a positive SQL expression), numbering copies from 0 in ``index_column``."""
    return (
        df.selectExpr("*", f"{count_sql} - 1 AS _last")
        .selectExpr("*", f"explode(sequence(0L, _last, {_REPEAT_CHUNK}L)) AS _from")
        .selectExpr(
            "*",
            f"explode(sequence(_from, least(_from + {_REPEAT_CHUNK - 1}, _last), 1L)) AS {index_column}",
        )
        .drop("_from", "_last")
    )
