"""Gold job: sensor coverage, one text document per run and day, and data quality tests on both."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumplake.functions.clock import local_day, utc_day, format_local_time
from pumplake.functions.columns import resolve_column_names, delivered_name, named
from pumplake.functions.formatting import decimal_text
from pumplake.operators.joins import lookup_join
from pumplake.operators.quality import not_null_results, unique_result
from pumplake.operators.reshape import aggregate_sensors
from pumplake.operators.spreading import in_ranges
from pumplake.schema import (
    FIELD_ZONE,
    GOLD_COVERAGE,
    GOLD_DOCUMENTS,
    RUN_KEY,
    RUN_NUMBER,
    SILVER_READINGS,
    TIME,
    WELL,
    sensor_columns,
)
from pumplake.sources.lake import Lake

MIN_VALID_RATIO = 0.9

# The coverage table also includes the time column, under the name used in the source exports.
TIME_SENSOR_NAME = "timestamp"

TEST_RESULTS = "test_results"

# Table name -> test name -> columns to test.
DATA_TESTS = {
    SILVER_READINGS: {"not_null": [*RUN_KEY, TIME]},
    GOLD_COVERAGE: {"not_null": [*RUN_KEY, "sensor"]},
    GOLD_DOCUMENTS: {"not_null": ["id", *RUN_KEY, "fecha"], "unique": ["id"]},
}


def valid_share(valid_count: Column, total_count: Column) -> Column:
    """Return the ratio rounded half up to three decimal places, using integer arithmetic so ties are exact."""
    return (
        F.call_function("div", valid_count * 2000 + total_count, total_count * 2)
        / 1000.0
    )


def column_coverage(silver_df: DataFrame) -> DataFrame:
    """Compute the row count, non-null count and non-null ratio per run for every column except the run key."""
    aggregations = {
        "total_registros": "count(*)",
        "registros_validos": "count({value})",
    }
    sensors = sensor_columns(silver_df)
    # A sensor name may collide with the time column's name, or case-insensitively with its alias.
    time_alias = resolve_column_names([TIME_SENSOR_NAME], [], reserved=sensors)[
        TIME_SENSOR_NAME
    ]
    counts = aggregate_sensors(
        silver_df.withColumnRenamed(TIME, time_alias),
        RUN_KEY,
        [time_alias, *sensors],
        **aggregations,
    )
    return counts.withColumn(
        "porcentaje_valido",
        valid_share(F.col("registros_validos"), F.col("total_registros")),
    )


def sensor_coverage(
    silver_df: DataFrame, threshold: float = MIN_VALID_RATIO
) -> DataFrame:
    """Return each run's columns whose rounded non-null ratio, after interpolation, is at least ``threshold``."""
    return column_coverage(silver_df).filter(F.col("porcentaje_valido") >= threshold)


def covered_readings(silver_df: DataFrame, coverage: DataFrame) -> DataFrame:
    """Return the values used in documents in long format: numbered runs and sensors in ``coverage`` only."""
    sensors = sensor_columns(silver_df)
    readings = silver_df.select(
        *RUN_KEY, TIME, utc_day(TIME).alias("fecha"), _values(sensors)
    )
    return (
        _with_coverage_flags(readings, coverage, sensors)
        .withColumn("covered", _covered_sensor_names(sensors))
        .selectExpr(
            *RUN_KEY, TIME, "inline(arrays_zip(covered, values)) AS (sensor, valor)"
        )
        .filter("sensor IS NOT NULL")
    )


def document_id(day: Column) -> Column:
    """Build a document ID in the format ``well-run-yyyyMMdd``."""
    date_key = F.replace(day.cast("string"), F.lit("-"), F.lit(""))
    return F.concat(
        WELL, F.lit("-"), F.col(RUN_NUMBER).cast("string"), F.lit("-"), date_key
    )


def format_reading_line(local_time: Column, sensor: Column, value: Column) -> Column:
    """Format a document line, e.g. ``2022-03-08 14:20 | corriente: 41.0``. Returns null if ``sensor`` is null."""
    return F.when(
        sensor.isNotNull(),
        F.concat(local_time, F.lit(" | "), sensor, F.lit(": "), decimal_text(value)),
    )


def build_daily_documents(
    silver_df: DataFrame, coverage: DataFrame, time_zone: str = FIELD_ZONE
) -> DataFrame:
    """Build one document per numbered run and local day, with a line per silver row and sensor in ``coverage``.

    Lines are sorted by timestamp, sensor and text. Rows are shuffled once, range-partitioned by well and day so
    that each task can group them in memory. Values are formatted only after the shuffle, because the text is
    ten times larger. ``silver_df`` is scanned several times, so it should be a materialized table.
    """
    sensors = sensor_columns(silver_df)
    value_columns = [f"_value{index}" for index in range(len(sensors))]
    dated_df = silver_df.select(
        *RUN_KEY, TIME, local_day(TIME, time_zone), *map(named, sensors)
    )
    flagged_df = _with_coverage_flags(
        dated_df.toDF(*RUN_KEY, "at", "fecha", *value_columns), coverage, sensors
    )
    sorted_rows = F.sort_array(
        F.collect_list(
            F.struct(
                "at",
                format_local_time("at", time_zone).alias("clock"),
                _values(value_columns),
            )
        )
    )
    daily_df = (
        in_ranges(flagged_df, silver_df.count(), WELL, "fecha")
        .groupBy(WELL, "fecha", RUN_NUMBER, "flags")
        .agg(sorted_rows.alias("rows"), _covered_sensor_names(sensors).alias("covered"))
    )

    def format_lines(row: Column) -> Column:
        return F.zip_with(
            "covered",
            row["values"],
            lambda sensor, value: format_reading_line(row["clock"], sensor, value),
        )

    def to_sortable_segments(row: Column, index: Column) -> Column:
        """Return one sortable segment per row, or one per line so that rows with duplicate timestamps interleave."""
        is_duplicate = row["at"].isin(
            F.get("rows", index - 1)["at"], F.get("rows", index + 1)["at"]
        )
        segments = F.when(is_duplicate, format_lines(row)).otherwise(
            F.array(F.concat_ws("\n", format_lines(row)))
        )
        return F.transform(
            segments,
            lambda text, position: F.struct(row["at"], position, text.alias("text")),
        )

    duplicates = F.filter(
        "rows", lambda row, index: row["at"] == F.get("rows", index - 1)["at"]
    )
    presorted_lines = F.when(
        F.array_size(duplicates) == 0, F.flatten(F.transform("rows", format_lines))
    )
    content = F.concat_ws(
        "\n",
        presorted_lines.otherwise(
            F.sort_array(F.flatten(F.transform("rows", to_sortable_segments)))["text"]
        ),
    )
    return daily_df.select(
        document_id(F.col("fecha")).alias("id"),
        content.alias("content"),
        *RUN_KEY,
        "fecha",
    )


def line_count(content: Column | str) -> Column:
    """Count the lines in a document."""
    return (
        F.octet_length(content) - F.octet_length(F.replace(content, F.lit("\n"))) + 1
    ).cast("long")


def run_data_tests(
    silver_df: DataFrame, coverage: DataFrame, documents: DataFrame
) -> DataFrame:
    """Run the eleven data quality tests and return one row per test. Failures are reported, not raised."""
    results = []
    for table_name, df in {
        SILVER_READINGS: silver_df,
        GOLD_COVERAGE: coverage,
        GOLD_DOCUMENTS: documents,
    }.items():
        results.append(
            (table_name, not_null_results(df, DATA_TESTS[table_name]["not_null"]))
        )
        results += [
            (table_name, unique_result(df, column))
            for column in DATA_TESTS[table_name].get("unique", [])
        ]
    labelled_results = [
        result.select(F.lit(table_name).alias("table_name"), "*")
        for table_name, result in results
    ]
    return reduce(DataFrame.unionByName, labelled_results).withColumn(
        "passed", F.col("failures") == 0
    )


def write_tables(
    lake: Lake,
    silver_df: DataFrame,
    time_zone: str = FIELD_ZONE,
    threshold: float = MIN_VALID_RATIO,
) -> tuple[DataFrame, DataFrame]:
    """Replace the coverage table, then the documents table that depends on it, and return both as stored."""
    coverage = lake.gold(GOLD_COVERAGE).create_or_replace(
        sensor_coverage(silver_df, threshold)
    )
    return coverage, lake.documents().create_or_replace(
        build_daily_documents(silver_df, coverage, time_zone), arranged=True
    )


def build(
    lake: Lake, time_zone: str = FIELD_ZONE, threshold: float = MIN_VALID_RATIO
) -> DataFrame:
    """Rebuild and publish both gold tables from silver, test the stored tables, and return the test results."""
    silver_df = lake.silver(SILVER_READINGS).published()
    coverage, documents = write_tables(lake, silver_df, time_zone, threshold)
    return lake.gold(TEST_RESULTS).create_or_replace(
        run_data_tests(silver_df, coverage, documents)
    )


def _values(sensors: Sequence[str]) -> Column:
    return F.array(*map(named, sensors)).cast("array<double>").alias("values")


def _with_coverage_flags(
    df: DataFrame, coverage: DataFrame, sensors: Sequence[str]
) -> DataFrame:
    """Filter to numbered runs with a sensor in ``coverage`` and add ``flags``: a digit per sensor, 1 if covered."""
    source_names = [delivered_name(sensor) for sensor in sensors]
    flag_exprs = [
        F.max((F.col("sensor") == name).cast("int")).cast("string")
        for name in source_names
    ]
    run_flags = (
        coverage.filter(F.col("sensor").isin(source_names))
        .groupBy(*RUN_KEY)
        .agg(F.concat(*flag_exprs).alias("flags"))
    )
    return lookup_join(df, run_flags, RUN_KEY, spread_by="fecha")


def _covered_sensor_names(sensors: Sequence[str]) -> Column:
    """Return an array of sensor names, with null for each sensor that is not set in ``flags``."""
    names = [
        F.when(F.substring("flags", i, 1) == "1", delivered_name(sensor))
        for i, sensor in enumerate(sensors, 1)
    ]
    return F.array(*names).cast("array<string>")
