"""Checks for primary key constraints, which Parquet cannot enforce."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumplake.operators.quality import key_violations
from pumplake.plans.export import PRIMARY_KEYS
from pumplake.schema import LEDGER

TABLE_KEYS = {LEDGER: ["file_name"], **PRIMARY_KEYS}


def find_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the null or duplicate primary keys in the given tables. Columns outside a table's own key are null."""
    violation_dfs = [
        key_violations(df, TABLE_KEYS[name]).withColumn("table_name", F.lit(name))
        for name, df in tables.items()
    ]
    key_columns = dict.fromkeys(
        column for name in tables for column in TABLE_KEYS[name]
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), violation_dfs
    )
    return combined_df.select("table_name", *key_columns, "row_count", "has_null")
