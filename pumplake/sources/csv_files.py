"""Parse many CSV files, each with its own header, in a single pass using built-in functions.

Spark's CSV reader applies one schema by position to all input files and cannot reject a file as a whole.
Here each file is validated as a single row, which avoids a shuffle, and is exploded into records
afterwards. ``large_files`` splits files that are too large for one task into smaller ones.
"""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumplake.functions.parsing import INTEGER_PATTERN, NUMBER_PATTERN, parse_instant
from pumplake.schema import FIELD_NAME, READINGS, RUN_NUMBER, RUNS, WELL
from pumplake.sources.deliveries import (
    FILE_FAMILIES,
    READING_FILES,
    FileFamily,
    identify_deliveries,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# A quote is special only at the start of a cell. Quantifiers are possessive, so matching never backtracks.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_TEXT}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"{_CELL}(?:,{_CELL})*+"
_LINE_END = r"\r?\n"

# Records are cast in chunks of this size, which distributes a large file across tasks.
CHUNK_RECORDS = 10_000


def parse_files(deliveries: DataFrame) -> DataFrame:
    """Parse the ``csv_text`` of identified deliveries into ``header``, ``records`` and ``problem``.

    ``records`` holds the raw text of each record after the header. ``problem`` holds the validation error, or null
    for a valid file. All three are null when ``csv_text`` is null.
    """
    split_df = (
        deliveries.withColumn(
            "_text", F.concat(F.ltrim("csv_text", F.lit(BYTE_ORDER_MARK)), F.lit("\n"))
        )
        .withColumn("_lines", _split_records(F.col("_text")))
        .withColumns(
            {
                "header": cells(F.get("_lines", 0)),
                "records": F.expr("slice(_lines, 2, array_size(_lines))"),
            }
        )
    )
    # The generator blocks predicate pushdown, so downstream filters do not repeat the parsing.
    parsed_cols = F.inline(
        F.array(F.struct("header", "records", _detect_problem().alias("problem")))
    )
    return split_df.select(
        *[name for name in deliveries.columns if name != "csv_text"], parsed_cols
    )


def parse_valid_files(
    deliveries: DataFrame,
    families: Sequence[FileFamily] = FILE_FAMILIES,
    field: str = FIELD_NAME,
) -> DataFrame:
    """Parse deliveries of the given families, keeping only those with a valid file name and valid contents."""
    is_selected = (
        F.col("bronze_table").isin([family.table for family in families])
        & F.col(WELL).isNotNull()
    )
    return (
        parse_files(identify_deliveries(deliveries, field).filter(is_selected))
        .filter("problem IS NULL")
        .drop("problem")
    )


def cells(record: Column) -> Column:
    """Split a CSV record into an array of unquoted cells."""
    quote_aware_split = F.transform(
        F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(rf"\G({_CELL}),")),
        _unquote,
    )
    return F.when(record.contains('"'), quote_aware_split).otherwise(
        F.split(record, ",")
    )


def has_balanced_quotes(text: Column) -> Column:
    """Check that ``text`` has no unclosed quote. It must start at a record boundary and end in a line feed."""
    return ~text.contains('"') | text.rlike(rf"\A(?:{_RECORD}{_LINE_END})*+\z")


def first_record(text: Column) -> Column:
    """Return the first non-empty record of newline-terminated text, or null if there is no complete record."""
    return F.nullif(
        F.regexp_extract(text, rf"\A(?:{_LINE_END})*+({_RECORD}){_LINE_END}", 1),
        F.lit(""),
    )


def required_date_headers() -> Column:
    """Return the date headers required for the row's ``bronze_table``."""
    return F.coalesce(
        *[
            F.when(F.col("bronze_table") == family.table, F.lit(list(family.dates)))
            for family in FILE_FAMILIES
        ]
    )


def parse_typed_records(
    files: DataFrame,
    family: FileFamily,
    keep: Sequence[str],
    extra_columns: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Explode a family's parsed files into one row per record, casting dates and attributes to their types.

    Each row also has its file's ``keep`` columns and ``_record``, its index within the file. ``extra_columns`` maps
    additional headers to a column name and type. Empty or missing cells and malformed dates become null.
    """
    column_specs = {
        **{name: (name, dtype) for name, dtype in family.attributes.items()},
        **(extra_columns or {}),
    }
    headers = [*family.dates, *column_specs]
    cell_exprs = {
        name: f"nullif(get(_cells, int(_places[{index}]) - 1), '')"
        for index, name in enumerate(headers)
    }
    header_positions = F.transform(
        F.lit(headers), lambda name: F.array_position("header", name)
    )
    return (
        files.filter(f"bronze_table = '{family.table}' AND array_size(records) > 0")
        .select(*keep, header_positions.alias("_places"), "records")
        .selectExpr(
            "*",
            f"explode(sequence(0, array_size(records) - 1, {CHUNK_RECORDS})) AS _first",
        )
        .selectExpr(
            *keep,
            "_places",
            "_first",
            f"slice(records, _first + 1, {CHUNK_RECORDS}) AS records",
        )
        .repartition(*keep, "_first")
        .selectExpr(
            *keep, "_places", "_first", "posexplode(records) AS (_offset, _line)"
        )
        .withColumn("_cells", cells(F.col("_line")))
        .select(
            *keep,
            F.expr("_first + _offset"),
            *[
                parse_instant(F.expr(cell_exprs[name]), family.allows_t)
                for name in family.dates
            ],
            *[
                F.expr(f"try_cast({cell_exprs[name]} AS {dtype})")
                for name, (_, dtype) in column_specs.items()
            ],
        )
        .toDF(
            *keep,
            "_record",
            *family.dates.values(),
            *[column for column, _ in column_specs.values()],
        )
    )


def extract_extra_cells(
    files: DataFrame, family: FileFamily, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot a family's undeclared columns into ``column_name`` and ``cell``, alongside the ``keep`` columns.

    Each undeclared column also gets one null cell, so that header-only files appear in the result.
    """
    extra_headers = F.array_except("header", F.lit(family.declared))
    family_df = files.filter(
        (F.col("bronze_table") == family.table) & (F.array_size(extra_headers) > 0)
    )
    lines_df = family_df.select(
        *keep, "header", F.explode(F.array_append("records", "")).alias("_line")
    )
    cells_df = lines_df.select(
        *keep,
        F.inline(F.arrays_zip("header", cells(F.col("_line")))).alias(
            "column_name", "cell"
        ),
    )
    return cells_df.filter(~F.col("column_name").isin(family.declared)).withColumn(
        "cell", F.expr("nullif(cell, '')")
    )


def _split_records(text: Column) -> Column:
    """Split newline-terminated text into its non-empty records."""
    quote_aware_split = F.regexp_extract_all(text, F.lit(rf"\G({_RECORD}){_LINE_END}"))
    simple_split = F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")
    return F.array_remove(
        F.when(text.contains('"'), quote_aware_split).otherwise(simple_split), ""
    )


def _unquote(cell: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"(.*)'
    unescaped = F.replace(F.regexp_extract(cell, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        cell.startswith('"'), F.concat(unescaped, F.regexp_extract(cell, pattern, 2))
    ).otherwise(cell)


def _cell_pattern(name: Column) -> Column:
    """Return the regex for a valid cell, quoted or unquoted, under the given header name."""
    table = F.col("bronze_table")
    return (
        F.when(
            (table == READINGS) & ~name.isin(*READING_FILES.dates),
            f'(?:{NUMBER_PATTERN}|"{NUMBER_PATTERN}?")?+',
        )
        .when(
            (table == RUNS) & (name == RUN_NUMBER),
            f'(?:{INTEGER_PATTERN}|"{INTEGER_PATTERN}?")?+',
        )
        .otherwise(_CELL)
    )


def _all_records_match(text: Column, cell_patterns: Column) -> Column:
    """Check that every record after the header matches ``cell_patterns``. Trailing cells may be missing."""
    record_pattern = F.array_join(cell_patterns, rf"(?:,|(?={_LINE_END}))")
    header_pattern = rf"\A(?:{_LINE_END})*+{_RECORD}{_LINE_END}"
    return F.regexp_like(
        text,
        F.concat(
            F.lit(f"{header_pattern}(?:"), record_pattern, F.lit(rf"{_LINE_END})*+\z")
        ),
    )


@cache
def _detect_problem() -> Column:
    """Return a file's validation error, or null if it is valid.

    A valid file is scanned once, with a regex built from its header. Only invalid files are examined further.
    """
    text, header = F.col("_text"), F.col("header")
    return (
        F.when(text.isNull(), None)
        .when(
            header.isNull(),
            F.when(has_balanced_quotes(text), "no_header").otherwise("open_quote"),
        )
        .when(
            F.array_size(F.array_distinct(header)) < F.array_size(header),
            "repeated_header_name",
        )
        .when(
            F.array_size(F.array_except(required_date_headers(), header)) > 0,
            "missing_date_column",
        )
        .when(_all_records_match(text, F.transform(header, _cell_pattern)), None)
        .when(~has_balanced_quotes(text), "open_quote")
        .when(
            ~_all_records_match(
                text, F.array_repeat(F.lit(_CELL), F.array_size(header))
            ),
            "record_too_long",
        )
        .when(F.col("bronze_table") == RUNS, "bad_run_number")
        .otherwise("bad_sensor_value")
    )
