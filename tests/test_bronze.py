"""Tests for bronze ingestion. The corrupt files are synthetic."""

import os
from pumplake.schema import READINGS, RUNS
from pumplake.session import overriding
from pumplake.sources.deliveries import prune_old_contents, read_deliveries
from tests.building import collect_rows

ONE, TWO = "CAMPO-01_all.csv", "CAMPO-2_all.csv"
FIRST_DAY_FILES = [
    (
        ONE,
        "timestamp,a,b\n2023-08-24 00:10:00-06:00,1,2\n2023-08-24 00:20:00-06:00,3,4\n",
    ),
    (TWO, "b,timestamp,pozo\n6.5,2023-08-24 00:10:00-06:00,7\n"),
]
FIRST_DAY_ROWS = [("01", 10, 1.0, 2.0), ("01", 20, 3.0, 4.0), ("2", 10, None, 6.5)]


def read_bronze_rows(lake, *columns):
    return collect_rows(
        lake.bronze(READINGS).published(), *(columns or ["pozo", "ts", "a", "b"])
    )


def test_skips_reading_files_older_than_pending_deliveries(spark, tmp_path):
    for mtime, (name, text) in enumerate(FIRST_DAY_FILES):
        (tmp_path / name).write_text(text)
        os.utime(tmp_path / name, (mtime, mtime))
    deliveries = read_deliveries(spark, str(tmp_path))
    # Spark fails on reading a file above this size limit, which only the older file exceeds.
    with overriding(
        spark,
        {"spark.sql.sources.binaryFile.maxLength": str(len(FIRST_DAY_FILES[1][1]))},
    ):
        pruned_df = prune_old_contents(
            deliveries, deliveries.filter(f"file_name = '{TWO}'")
        )
        assert collect_rows(pruned_df, "file_name", "csv_text") == [
            (ONE, None),
            FIRST_DAY_FILES[1],
        ]
        assert collect_rows(
            prune_old_contents(deliveries, deliveries.limit(0)), "csv_text"
        ) == [(None,), (None,)]
