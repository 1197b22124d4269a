"""Reference SQL statements that define the expected query results.

Each package stores them in its ``sql`` folder, one file per result. They are written for DuckDB over a snapshot's
tables, for clarity rather than scale, and the tests compare the Spark output against them. A ``$name`` placeholder
expands to the statement with that name.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _find_sql_files()


def load_statement(name: str) -> str:
    """Load the SQL statement for ``name``, recursively expanding its placeholders into subqueries."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {
            placeholder: f"(\n{load_statement(placeholder)})"
            for placeholder in template.get_identifiers()
        }
    )
