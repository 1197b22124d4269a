"""Checks on the drop folder and the ledger, to run before or after a bronze load."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumplake.functions.clock import utc_day
from pumplake.functions.columns import delivered_name, named
from pumplake.functions.parsing import parse_instant
from pumplake.operators.joins import lookup_join
from pumplake.operators.reshape import sensor_names
from pumplake.schema import FIELD_NAME, TIME, WELL, sensor_columns
from pumplake.sources.csv_files import (
    cells,
    required_date_headers,
    parse_valid_files,
    parse_typed_records,
)
from pumplake.sources.deliveries import (
    FILE_FAMILIES,
    READING_FILES,
    get_latest_delivery_ids,
    well_of,
)
from pumplake.sources.scratch import materialize


def reconcile_ledger(
    ledger: DataFrame,
    bronze_tables: Sequence[DataFrame],
    deliveries: DataFrame,
    field: str = FIELD_NAME,
) -> DataFrame:
    """Return each file's load state by reconciling the ledger, the bronze tables and the drop folder.

    'unrecorded' means bronze rows without a ledger entry, which indicates an interrupted load. A file found only
    in the drop folder is 'waiting' if its name is valid and 'stray' otherwise.
    """
    file_name_dfs = [
        ledger.selectExpr("file_name", "'ledger' AS place"),
        deliveries.selectExpr("file_name", "'drop_folder'"),
        *[table.selectExpr("source_file", "'bronze'") for table in bronze_tables],
    ]
    location = F.col("place")
    in_ledger = F.col("in_ledger")
    has_rows = F.col("bronze_rows") > 0
    state = (
        F.when(in_ledger & has_rows, "loaded")
        .when(in_ledger, "recorded_empty")
        .when(has_rows, "unrecorded")
        .when(well_of(F.col("file_name"), field).isNotNull(), "waiting")
        .otherwise("stray")
    )
    return (
        reduce(DataFrame.union, file_name_dfs)
        .groupBy("file_name")
        .agg(
            F.bool_or(location == "ledger").alias("in_ledger"),
            F.count_if(location == "bronze").alias("bronze_rows"),
            F.count_if(location == "drop_folder").alias("deliveries"),
        )
        .withColumn("state", state)
    )


def count_date_errors(deliveries: DataFrame, field: str = FIELD_NAME) -> DataFrame:
    """Count the empty cells and the unparseable ones, which would load as null, per valid delivery and date column.

    Each file is checked within a single row, so no shuffle is needed.
    """
    allows_t = F.col("bronze_table").isin(
        [family.table for family in FILE_FAMILIES if family.allows_t]
    )

    def is_invalid_timestamp(cell: Column) -> Column:
        return (
            F.when(allows_t, parse_instant(cell, allow_t=True))
            .otherwise(parse_instant(cell))
            .isNull()
        )

    column_values = F.transform("records", lambda record: F.get(cells(record), "place"))
    return (
        parse_valid_files(deliveries, field=field)
        .withColumn("column_name", F.explode(required_date_headers()))
        .withColumn("place", F.expr("int(array_position(header, column_name)) - 1"))
        .withColumn("filled", F.filter(column_values, lambda cell: cell != ""))
        .withColumn("bad", F.filter("filled", is_invalid_timestamp))
        .selectExpr(
            "delivery_id",
            "column_name",
            "file_name",
            "bigint(array_size(records)) AS record_count",
            "bigint(array_size(records) - array_size(filled)) AS empty_cells",
            "bigint(array_size(bad)) AS bad_cells",
            "get(bad, 0) AS first_bad_cell",
        )
    )


def detect_schema_drift(
    deliveries: DataFrame, readings: DataFrame, field: str = FIELD_NAME
) -> DataFrame:
    """Find the sensor columns that are new in or missing from each valid readings file.

    A sensor is 'unknown' if bronze has no column for it, 'added' if the well has no bronze values for it,
    and 'dropped' if the well has bronze values for it but the file lacks the column.
    """
    sensors = sensor_columns(readings)
    known_sensors = sensor_names(sensors)
    populated_sensors = [
        F.when(F.count(named(sensor)) > 0, delivered_name(sensor)) for sensor in sensors
    ]
    well_sensors_df = readings.groupBy(WELL).agg(
        F.array_compact(F.array(*populated_sensors).cast("array<string>")).alias("had")
    )
    file_sensors = F.array_except("header", F.lit(list(READING_FILES.dates)))
    sensors_by_change = F.create_map(
        *(F.lit("unknown"), F.array_except(file_sensors, known_sensors)),
        *(
            F.lit("added"),
            F.array_except(F.array_intersect(file_sensors, known_sensors), "had"),
        ),
        *(F.lit("dropped"), F.array_except("had", file_sensors)),
    )
    return (
        parse_valid_files(deliveries, [READING_FILES], field)
        .join(well_sensors_df, WELL, "left")
        .select(
            "delivery_id", WELL, F.explode(sensors_by_change).alias("change", "sensors")
        )
        .select("delivery_id", F.explode("sensors").alias("sensor"), WELL, "change")
    )


def diff_redelivered_files(
    deliveries: DataFrame, readings: DataFrame, field: str = FIELD_NAME
) -> DataFrame:
    """Return the timestamps at which the latest delivery of a loaded readings file differs from its bronze rows.

    Only sensors present in bronze are compared, and duplicate rows do not count as changes.
    """
    sensors = sensor_columns(readings)
    latest_ids_df = get_latest_delivery_ids(deliveries).join(
        readings.selectExpr("source_file AS file_name").distinct(), "file_name"
    )
    candidates_df = deliveries.join(latest_ids_df, "delivery_id", "left_semi")
    files_df = materialize(
        parse_valid_files(candidates_df, [READING_FILES], field), "redelivered"
    )
    files_df = files_df.withColumnRenamed("file_name", "source_file")

    compare_columns = ["source_file", TIME, *map(named, sensors)]
    column_mapping = {delivered_name(sensor): (sensor, "double") for sensor in sensors}
    new_df = parse_typed_records(
        files_df, READING_FILES, ["source_file"], column_mapping
    )
    timestamped_df = readings.filter(F.col(TIME).isNotNull()).withColumn(
        "_day", utc_day(TIME)
    )
    old_df = lookup_join(
        timestamped_df,
        files_df.select("source_file"),
        ["source_file"],
        spread_by="_day",
        how="left_semi",
    )
    old_rows = F.col("old_rows")
    new_rows = F.col("new_rows")
    change_type = (
        F.when(old_rows == 0, "added")
        .when(new_rows == 0, "removed")
        .otherwise("changed")
    )
    return (
        old_df.select(*compare_columns, F.lit(False).alias("_is_new"))
        .union(new_df.select(*compare_columns, F.lit(True)))
        .filter(F.col(TIME).isNotNull())
        .groupBy(*compare_columns)
        .agg(
            F.expr("count_if(NOT _is_new) AS _old"), F.expr("count_if(_is_new) AS _new")
        )
        .groupBy("source_file", TIME)
        .agg(
            F.sum("_old").alias("old_rows"),
            F.sum("_new").alias("new_rows"),
            F.expr("bool_or(_old = 0 OR _new = 0) AS differs"),
        )
        .filter("differs")
        .select("source_file", TIME, change_type.alias("change"), old_rows, new_rows)
    )
