"""Command-line interface: build a warehouse, run a named query or SQL, or start a streaming job."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path
from types import UnionType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from ledgersift.catalog import discover_queries
from ledgersift.ledger import Ledger
from ledgersift.plans import medallion
from ledgersift.questions.guarded_sql import ReadOnlyViews, RejectedQuery
from ledgersift.session import build_session
from ledgersift.sources import jdbc
from ledgersift.sources.extracts import read_core_extracts
from ledgersift.sources.warehouse import LAYERS, IncompleteLayer, Warehouse
from ledgersift.streaming.jobs import JOBS
from ledgersift.streaming.runtime import read_file_stream

_ARGUMENT_PARSERS = {
    str: str,
    int: int,
    float: float,
    bool: lambda text: {"true": True, "false": False}[text.lower()],
    datetime: datetime.fromisoformat,
    Sequence[str]: lambda text: text.split(","),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ledgersift").setLevel(logging.INFO)
    try:
        options.action(build_session(options.master), options)
    except (argparse.ArgumentTypeError, IncompleteLayer, RejectedQuery) as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgersift", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; leave out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(name: str, action: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    run_parser = add_command("run", _run)
    resume_parser = add_command("resume", _resume)
    run_parser.add_argument(
        "source", help="folder of extracts, or JDBC URL of the source database"
    )
    run_parser.add_argument(
        "--login",
        type=Path,
        help="JSON file of JDBC properties, such as user and password",
    )
    for command in (run_parser, resume_parser):
        command.add_argument("warehouse", help="root folder of the stored layers")
        command.add_argument(
            "--as-of",
            required=True,
            type=datetime.fromisoformat,
            help="instant of the features",
        )
        command.add_argument(
            "--by-date",
            action="store_true",
            help="partition silver transactions by date",
        )
        command.add_argument(
            "--buckets",
            type=int,
            default=0,
            help="bucket transactions by id, for cheaper refreshes",
        )

    query_parser = add_command("query", _query)
    sql_parser = add_command("sql", _sql)
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an argument of the query",
    )
    for command in (query_parser, sql_parser):
        command.add_argument(
            "folder", help="folder of extracts, or root of a warehouse"
        )
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="write all rows to this new folder instead of showing 20",
        )
    sql_parser.add_argument("text")

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=JOBS)
    stream_parser.add_argument("landing", help="folder in which Parquet files arrive")
    stream_parser.add_argument(
        "warehouse",
        help="root folder with the silver dimensions, and for the job's tables",
    )
    stream_parser.add_argument(
        "--every",
        help='time between batches, such as "1 minute"; by default, catch up and stop',
    )
    return parser


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the bronze, silver, gold and graph layers from the source."""
    if options.source.startswith("jdbc:"):
        jdbc_properties = json.loads(options.login.read_text()) if options.login else {}
        sources = jdbc.read_core_tables(
            spark, jdbc.Database(options.source, jdbc_properties)
        )
    else:
        sources = read_core_extracts(spark, options.source, declared=False)
    warehouse = Warehouse(
        spark, options.warehouse, by_date=options.by_date, buckets=options.buckets
    )
    _show_reports(warehouse, medallion.run_layers(sources, warehouse, options.as_of))


def _resume(spark: SparkSession, options: argparse.Namespace) -> None:
    """Resume a run from its stored bronze layer, without reading the source."""
    warehouse = Warehouse(
        spark, options.warehouse, by_date=options.by_date, buckets=options.buckets
    )
    _show_reports(warehouse, medallion.resume(warehouse, options.as_of))


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query."""
    query = discover_queries()[options.name]
    _write_or_show(
        query(
            spark,
            options.folder,
            **dict(_parse_query_argument(query, arg) for arg in options.set),
        ),
        options.save,
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one read-only SQL query over the gold and graph tables."""
    table_names = [
        name
        for name in LAYERS["gold"] + LAYERS["graph"]
        if name in options.text.lower()
    ]
    _write_or_show(
        ReadOnlyViews(
            spark, Ledger.open(spark, options.folder).tables(table_names)
        ).query(options.text),
        options.save,
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job."""
    job = JOBS[options.job]
    job.run(
        read_file_stream(spark, options.landing, job.table),
        Warehouse(spark, options.warehouse),
        options.every,
    )


def _parse_query_argument(query: Callable, assignment: str) -> tuple[str, object]:
    """Parse NAME=VALUE using the type of the query's matching optional parameter. Lists are comma-separated."""
    name, _, raw_value = assignment.partition("=")
    optional = {
        p.name: p
        for p in inspect.signature(query).parameters.values()
        if p.default is not p.empty
    }
    if name not in optional:
        raise argparse.ArgumentTypeError(
            f"{query.__name__} takes {', '.join(optional) or 'no arguments'}, not {name}"
        )
    arg_type = optional[name].annotation
    try:
        return name, _ARGUMENT_PARSERS[
            get_args(arg_type)[0] if isinstance(arg_type, UnionType) else arg_type
        ](raw_value)
    except (KeyError, ValueError):
        raise argparse.ArgumentTypeError(
            f"{raw_value!r} is no value for {name}"
        ) from None


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _show_reports(
    warehouse: Warehouse, reports: Sequence[medallion.LayerReport]
) -> None:
    for report in reports:
        for title, rows in report.previews.items():
            print(title, *rows, sep="\n  ")
    medallion.describe_run(warehouse, reports).show(truncate=False)
