"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from pumplake.models import search
from pumplake.plans import bronze, export, gold, lakehouse, refresh, silver
from pumplake.reports import REPORTS
from pumplake.schema import FIELD_NAME, FIELD_ZONE
from pumplake.session import build_session, create_small_df
from pumplake.sources.database import Database
from pumplake.sources.deliveries import read_deliveries, stream_deliveries
from pumplake.sources.lake import Lake
from pumplake.streaming import layers
from pumplake.streaming.replay import catch_up

EXIT_TESTS_FAILED = 3


def _bronze(lake: Lake, drop: str, reload: bool, field: str) -> None:
    """Load the drop folder's new CSV files into bronze."""
    _show_outcomes(bronze.ingest(lake, drop, reload=reload, field=field))


def _silver(lake: Lake, as_of: datetime) -> None:
    """Rebuild the five silver tables from bronze."""
    silver.build(lake, as_of)


def _gold(lake: Lake, zone: str, threshold: float) -> int:
    """Rebuild the gold tables from silver and run the data tests."""
    return _tests_exit_code(gold.build(lake, zone, threshold))


def _daily(lake: Lake, drop: str, as_of: datetime, zone: str, field: str) -> int:
    """Run the bronze, silver and gold jobs in sequence."""
    report = lakehouse.run(lake, drop, as_of, zone, field)
    _show_outcomes(report.deliveries)
    return _tests_exit_code(report.tests)


def _refresh(
    lake: Lake, drop: str, as_of: datetime, zone: str, threshold: float, field: str
) -> None:
    """Reload re-delivered files and recompute silver and gold for the affected wells only."""
    wells = refresh.reload_wells(
        lake, read_deliveries(lake.spark, drop, large_by_path=True), field
    )
    changes_df = refresh.merge_documents(
        lake, wells, refresh.refresh_silver(lake, wells, as_of), zone, threshold
    )
    changes_df.groupBy("action").count().show()


def _watch(lake: Lake, drop: str, every: str | None, field: str) -> None:
    """Stream files into bronze as they arrive, without rereading earlier ones."""
    writer = layers.ingest_files(lake, stream_deliveries(lake.spark, drop), field, drop)
    if every:
        writer.trigger(processingTime=every).start().awaitTermination()
    else:
        catch_up(writer)


def _export(lake: Lake, url: str) -> None:
    """Append silver to a SQL database with primary keys."""
    report_df = export.load_database(lake, Database(lake.spark, url))
    report_df.groupBy("silver_table").sum("rows_loaded", "rows_held").show(
        truncate=False
    )


def _index(lake: Lake) -> None:
    """Build the search index for the gold documents."""
    search.build_index(lake, lake.documents().read())


def _ask(lake: Lake, question: str) -> None:
    """List the indexed documents that best answer a question."""
    hits_df = search.search(
        lake,
        create_small_df(
            lake.spark, [(1, question)], "question_id long, question string"
        ),
    )
    hits_df.select("status", "rank", "id").orderBy("rank").show(truncate=False)


def _report(spark: SparkSession, name: str, snapshot: str, output: str | None) -> None:
    """Run a named job or report on a snapshot, or on a lake's bronze folder."""
    result_df = REPORTS[name](spark, snapshot)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


def _list() -> None:
    """List the jobs and reports that the report command can run."""
    for name, report_fn in REPORTS.items():
        print(f"{name}: {inspect.getdoc(report_fn).splitlines()[0]}")


def _show_outcomes(deliveries: DataFrame) -> None:
    deliveries.groupBy("outcome", "problem").count().orderBy("outcome", "problem").show(
        truncate=False
    )


def _tests_exit_code(results_df: DataFrame) -> int:
    results_df.show(truncate=False)
    return 0 if results_df.filter("NOT passed").isEmpty() else EXIT_TESTS_FAILED


def _instant(text: str) -> datetime:
    parsed = (
        datetime.now(timezone.utc) if text == "now" else datetime.fromisoformat(text)
    )
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


_COMMANDS = [
    _bronze,
    _silver,
    _gold,
    _daily,
    _refresh,
    _watch,
    _export,
    _index,
    _ask,
    _report,
    _list,
]

# Each command accepts the options whose names match its function's parameters.
_OPTIONS = {
    "lake": {"required": True, "help": "the lake's root folder"},
    "drop": {
        "required": True,
        "help": "the drop folder, or a Parquet table of deliveries",
    },
    "reload": {
        "action": "store_true",
        "help": "also load names that the ledger knows, in place of their rows",
    },
    "field": {
        "default": FIELD_NAME,
        "help": "the field's name, with which file names begin",
    },
    "as_of": {
        "type": _instant,
        "default": "now",
        "help": "the ISO instant at which runs count as active",
    },
    "zone": {
        "default": FIELD_ZONE,
        "help": "the time zone of the documents' days and clocks",
    },
    "threshold": {
        "type": float,
        "default": gold.MIN_VALID_RATIO,
        "help": "the least share of valid values",
    },
    "every": {
        "help": "how often to look, like '5 minutes'; without it, load what is there and stop"
    },
    "url": {"required": True, "help": "the database's JDBC address"},
    "question": {"required": True, "help": "in Spanish or English"},
    "name": {
        "required": True,
        "choices": REPORTS,
        "metavar": "NAME",
        "help": "see the list command",
    },
    "snapshot": {"required": True, "help": "the folder with the input tables"},
    "output": {
        "help": "a new folder for the result as Parquet; without it, the first rows are shown"
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pumplake", description="A Spark lakehouse for well-pump telemetry."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in _COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for name in _get_parameter_names(command):
            if name in _OPTIONS:
                subparser.add_argument(f"--{name.replace('_', '-')}", **_OPTIONS[name])
        if "lake" in _get_parameter_names(command):
            subparser.add_argument(
                "--namespace",
                default="",
                help="a prefix for the lake's catalog schemas",
            )
            subparser.add_argument(
                "--refreshable",
                action="store_true",
                help="keep silver and gold clustered by well",
            )
    return parser


def _get_parameter_names(command: Callable) -> list[str]:
    return list(inspect.signature(command).parameters)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code, which is ``EXIT_TESTS_FAILED`` if a data test failed."""
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    if "lake" in args:
        lake_options = {name: args.pop(name) for name in ("namespace", "refreshable")}
        args["lake"] = Lake(build_session(), args["lake"], **lake_options)
    if "spark" in _get_parameter_names(command):
        args["spark"] = build_session()
    return command(**args) or 0
