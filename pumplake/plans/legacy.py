"""Import and export readings for the legacy store, which holds each as a JSON payload with lineage columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumplake.functions.clock import format_local_time
from pumplake.functions.columns import delivered_name, named
from pumplake.functions.parsing import is_number, parse_instant
from pumplake.plans.bronze import extra_columns
from pumplake.schema import (
    LINEAGE_COLUMNS,
    READINGS,
    STANDARD_SENSORS,
    TIME,
    WELL,
    sensor_columns,
)
from pumplake.sources.deliveries import READING_FILES
from pumplake.sources.lake import Lake
from pumplake.sources.scratch import materialize
from pumplake.sources.table import Table

ENVELOPES = "sensor_data_json"
MIGRATED = "sensor_data_migrated"
QUARANTINE = "sensor_data_quarantine"

TIME_JSON_KEY = "timestamp"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def to_envelopes(readings: DataFrame) -> DataFrame:
    """Serialize each bronze reading's timestamp and non-null sensor values as a JSON object in ``raw_data``."""
    json_fields = {
        TIME_JSON_KEY: F.concat(
            format_local_time(TIME, "UTC", seconds=True), F.lit("+00:00")
        ),
        **{
            delivered_name(sensor): named(sensor) for sensor in sensor_columns(readings)
        },
    }
    non_null_flags = [
        named(name).isNotNull().cast("int")
        for name in [TIME, *sensor_columns(readings)]
    ]
    payload = F.struct(*[value.alias(name) for name, value in json_fields.items()])
    return readings.select(
        WELL,
        TIME,
        *LINEAGE_COLUMNS,
        sum(non_null_flags[1:], non_null_flags[0]).alias("member_count"),
        F.to_json(payload, {"ignoreNullFields": "true"}).alias("raw_data"),
    )


def parse_envelopes(envelopes: DataFrame) -> DataFrame:
    """Parse and validate envelopes, adding ``status`` and, for 'ok' rows, ``ts`` and a ``sensors`` string map.

    The status is the first match among 'no_well', 'bad_json' (not exactly one JSON object), 'bad_value'
    (a sensor value that is neither null nor a number, quoted or unquoted) and 'ok'.
    """
    # Spark's parser stops after the first value. Wrap it in an array ending in a sentinel to detect trailing content.
    sentinel = F.xxhash64("raw_data").cast("string")
    wrapped_json = F.concat(
        F.lit("["), "raw_data", F.lit(',{"end":"'), sentinel, F.lit('"}]')
    )
    parsed_values = F.col("_values")
    is_single_object = (F.array_size(parsed_values) == 2) & (
        F.get(parsed_values, 1)["end"] == sentinel
    )
    json_fields = F.when(is_single_object, F.get(parsed_values, 0))
    sensors = F.transform_values(
        F.map_filter(json_fields, lambda key, _: key != TIME_JSON_KEY),
        _restore_overflow,
    )
    status = (
        F.when(F.col(WELL).isNull(), "no_well")
        .when(json_fields.isNull(), "bad_json")
        .when(
            F.exists(F.map_values(sensors), lambda value: ~is_number(value)),
            "bad_value",
        )
        .otherwise("ok")
    )
    is_valid = F.col("status") == "ok"
    return (
        envelopes.withColumn(
            "_values",
            F.from_json(
                wrapped_json, "array<map<string, string>>", _STRICT_JSON_OPTIONS
            ),
        )
        .withColumn("status", status)
        .withColumns(
            {
                TIME: F.when(is_valid, parse_instant(json_fields[TIME_JSON_KEY])),
                "sensors": F.when(is_valid, sensors),
            }
        )
        .drop("_values")
    )


def sensor_values(column_mapping: Mapping[str, str]) -> list[Column]:
    """Extract entries of the ``sensors`` map as doubles. ``column_mapping`` maps JSON keys to column names."""
    return [
        F.col("sensors")[key].cast("double").alias(column)
        for key, column in column_mapping.items()
    ]


def migrate(lake: Lake, envelopes: DataFrame) -> DataFrame:
    """Write valid envelopes to a typed table, quarantine invalid ones, and return all parsed envelopes."""
    parsed_df = _parse_and_materialize(envelopes)
    table = lake.bronze(MIGRATED)
    table.create_or_replace(_to_wide_readings(parsed_df.filter("status = 'ok'"), table))
    lake.bronze(QUARANTINE).create_or_replace(
        parsed_df.filter("status != 'ok'").select(*envelopes.columns, "status")
    )
    return parsed_df


def backfill(lake: Lake, envelopes: DataFrame) -> DataFrame:
    """Backfill bronze with the latest version of each timestamped reading that exists only in the legacy store.

    Returns the parsed inserted rows, each with its count of valid ``versions``. Existing rows are never updated.
    """
    table = lake.bronze(READINGS)
    timestamped_df = _parse_and_materialize(envelopes).filter(F.col(TIME).isNotNull())
    latest_version = F.max_by(
        F.struct("sensors", *LINEAGE_COLUMNS),
        F.struct("ingestion_timestamp", "id_ingestion"),
    )
    candidates = timestamped_df.groupBy(WELL, TIME).agg(
        latest_version.alias("latest"), F.count("*").alias("versions")
    )
    # Bronze is much larger, so filter it to the matching keys with a semi join before it is shuffled.
    existing_keys = (
        table.read()
        .join(timestamped_df, [WELL, TIME], "left_semi")
        .select(WELL, TIME)
        .distinct()
    )
    missing_df = candidates.join(existing_keys, [WELL, TIME], "left_anti").select(
        WELL, TIME, "versions", "latest.*"
    )
    inserted_df = materialize(missing_df, "backfill")
    # Bronze guarantees lineage on every row, but the legacy store did not.
    lineage = {
        "source_file": F.coalesce("source_file", F.lit("legacy_readings")),
        "ingestion_timestamp": F.coalesce("ingestion_timestamp", F.current_timestamp()),
    }
    table.append(_to_wide_readings(inserted_df.withColumns(lineage), table))
    table.publish()
    return inserted_df


def _restore_overflow(_: Column, value: Column) -> Column:
    """Restore a numeric literal for JSON numbers that overflow a double, which Spark parses as a quoted Infinity."""
    is_overflow = value.isin('"Infinity"', '"-Infinity"') & ~F.col("raw_data").contains(
        "Infinity\\"
    )
    return F.when(
        is_overflow, F.when(value.contains("-"), "-1e999").otherwise("1e999")
    ).otherwise(value)


def _parse_and_materialize(envelopes: DataFrame) -> DataFrame:
    """Parse envelopes into a scratch table, retaining ``raw_data`` only for invalid rows."""
    raw_if_invalid = F.when(F.col("status") != "ok", F.col("raw_data"))
    return materialize(
        parse_envelopes(envelopes).withColumn("raw_data", raw_if_invalid),
        "parsed-envelopes",
    )


def _to_wide_readings(parsed_df: DataFrame, table: Table) -> DataFrame:
    """Convert parsed envelopes to wide format for ``table``, with a column for every sensor they contain."""
    distinct_sensors = (
        parsed_df.select(F.explode(F.map_keys("sensors"))).distinct().collect()
    )
    sensor_types = dict.fromkeys(
        [*STANDARD_SENSORS, *[name for (name,) in distinct_sensors]], "double"
    )
    column_mapping = {
        name: column
        for name, (column, _) in extra_columns(
            table, READING_FILES, sensor_types
        ).items()
    }
    return parsed_df.select(
        WELL, TIME, *sensor_values(column_mapping), *LINEAGE_COLUMNS
    )
