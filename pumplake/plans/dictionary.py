"""Data dictionary: catalog metadata, row counts and null counts for published tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumplake.functions.columns import named
from pumplake.plans.gold import DATA_TESTS
from pumplake.session import run_concurrently, create_small_df
from pumplake.sources.lake import Lake

DICTIONARY_SCHEMA = (
    "layer string, table_name string, column_name string, data_type string, table_description string,"
    " column_description string, tests string, row_count long, null_count long"
)


def build_data_dictionary(lake: Lake, tables: Sequence[tuple[str, str]]) -> DataFrame:
    """Return one row per column of the published ``tables``, given as ``(layer, name)`` pairs."""

    def profile_table(table_id: tuple[str, str]) -> list[tuple]:
        qualified_name = lake.namespace + ".".join(table_id)
        catalog = lake.spark.catalog
        columns = catalog.listColumns(qualified_name)
        table_description = catalog.getTable(qualified_name).description
        count_exprs = [
            F.count("*"),
            *[F.count(named(column.name)) for column in columns],
        ]
        n_rows, *non_null_counts = (
            lake.spark.table(qualified_name).select(*count_exprs).first()
        )

        def get_test_names(column_name: str) -> str | None:
            return (
                ",".join(
                    test
                    for test, tested_columns in DATA_TESTS.get(table_id[1], {}).items()
                    if column_name in tested_columns
                )
                or None
            )

        return [
            (
                *table_id,
                column.name,
                column.dataType,
                table_description,
                column.description,
                get_test_names(column.name),
                n_rows,
                n_rows - n_non_null,
            )
            for column, n_non_null in zip(columns, non_null_counts)
        ]

    return create_small_df(
        lake.spark,
        [
            row
            for rows in run_concurrently(lake.spark, profile_table, tables)
            for row in rows
        ],
        DICTIONARY_SCHEMA,
    )
