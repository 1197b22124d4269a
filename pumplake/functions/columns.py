"""Helpers for referencing columns with arbitrary names and cleaning their values."""

import json
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_COLLISION_SUFFIX_PATTERN = re.compile(r"__alt\d+\Z")


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, handling spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column called ``name``, treating special characters literally."""
    return F.col(quoted(name))


def long_array(values: Iterable[int]) -> Column:
    """Build a constant array of longs from one JSON string, since ``lit`` would make a JVM call per value."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<long>")


def is_finite(name: str) -> Column:
    """Return whether the column's value is neither NaN nor infinite, or null for null input."""
    return F.expr(f"abs({quoted(name)}) < double('Infinity')")


def finite_sql(sql_expr: str) -> str:
    """Build a SQL expression that returns ``sql_expr`` if it is finite and null otherwise."""
    return f"if(abs({sql_expr}) < double('Infinity'), {sql_expr}, null)"


def finite(name: str) -> Column:
    """Return the column with NaN and infinite values replaced by null."""
    return F.expr(finite_sql(quoted(name)))


def label(name: str) -> Column:
    """Normalize a manually entered label by trimming and lowercasing it. Empty strings become null."""
    return F.expr(f"nullif(lower(trim({quoted(name)})), '')")


def label_or_unknown(name: str) -> Column:
    """Normalize a label like ``label``, replacing null with 'unknown'."""
    return F.coalesce(label(name), F.lit("unknown"))


def is_unplanned(category_column: str = "categoria_principal") -> Column:
    """Return whether a stoppage is categorized as unplanned. The result is never null."""
    return label(category_column).eqNullSafe("no programado")


def resolve_column_names(
    names: Iterable[str], existing: Iterable[str], reserved: Iterable[str]
) -> dict[str, str]:
    """Map each source column name to the table column that stores it.

    A name is used as is unless it is reserved, starts with an underscore like the helper columns, or differs from
    another column only in case, which Spark cannot distinguish. Such names get a suffix, which ``delivered_name``
    strips.
    """
    reserved = set(reserved)
    column_mapping = {
        delivered_name(column): column for column in existing if column not in reserved
    }
    used_names = {column.lower() for column in [*reserved, *column_mapping.values()]}
    names = sorted(set(names))
    for name in names:
        if name in column_mapping:
            continue
        column, suffix_index = name, 0
        needs_suffix = name[:1] in ("", "_") or delivered_name(name) != name
        while column.lower() in used_names or (needs_suffix and not suffix_index):
            suffix_index += 1
            column = f"{name}__alt{suffix_index}"
        column_mapping[name] = column
        used_names.add(column.lower())
    return {name: column_mapping[name] for name in names}


def delivered_name(column: str) -> str:
    """Return a column's name in the source file by stripping any collision suffix."""
    return _COLLISION_SUFFIX_PATTERN.sub("", column)
