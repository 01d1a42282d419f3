"""Command-line interface with one subcommand per entry point and an option for each of its parameters."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from troyline.plans.file_import import build_history_from_files, run_scan
from troyline.plans.valuation import published_report
from troyline.queries import (
    deliveries,
    evaluation,
    extraction,
    features,
    files,
    history,
    learning,
    panels,
    streams,
)
from troyline.queries.inputs import MAIN_STORE_AREA, read, get_store
from troyline.session import create_session
from troyline.sources.csv_scan import read_files
from troyline.sources.fetch import HttpTransport
from troyline.sources.starter import ENDPOINTS, starter_tables
from troyline.sources.tables import Tables


def init(
    spark: SparkSession, folder: str, root: str | None = None, csv: Sequence[str] = ()
) -> DataFrame:
    """Create the input tables for a gold valuation from twelve public series. Fails if a table already exists."""
    tables = starter_tables(spark)
    if csv:
        values = run_scan(get_store(spark, root, "files"), read_files(spark, *csv))
        imported = build_history_from_files(values, tables["series_manifest"])
        tables |= {
            "staged_bars": imported.bar_lines,
            "staged_values": imported.value_lines,
        }
    for name, df in tables.items():
        df.write.parquet(Tables(spark, folder).path(name))
    return read(spark, folder, "series_manifest")


def report(spark: SparkSession, root: str) -> DataFrame:
    """Return the latest published dataset with its results, reading only from the storage root."""
    return published_report(get_store(spark, root, MAIN_STORE_AREA))


def get_queries_by_name() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of ``troyline.queries``, keyed by name."""
    return {
        name: function
        for module in (
            extraction,
            files,
            history,
            deliveries,
            panels,
            features,
            evaluation,
            learning,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and either show the first rows of its result or write the full result to ``--output``."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    output = options.pop("output")
    output_format = options.pop("format")
    result_df = command(create_session(), **options)
    if output:
        result_df.write.format(output_format).option("header", True).save(output)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="troyline", description="Market and economic time series on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in {
        "init": init,
        **get_queries_by_name(),
        "report": report,
    }.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__.splitlines()[0], description=function.__doc__
        )
        subparser.set_defaults(command=function)
        _add_options(subparser, inspect.signature(function).parameters)
    return parser


def _add_options(parser: argparse.ArgumentParser, parameters: Sequence[str]) -> None:
    if "folder" in parameters:
        parser.add_argument(
            "--tables", dest="folder", required=True, help="folder of the input tables"
        )
    if "root" in parameters:
        parser.add_argument(
            "--root", required=True, help="storage root, to be kept between runs"
        )
    if "start" in parameters:
        parser.add_argument(
            "--start",
            type=date.fromisoformat,
            required=True,
            help="first day of the delivery log",
        )
    if "as_of" in parameters:
        parser.add_argument(
            "--as-of",
            type=date.fromisoformat,
            default=date.today(),
            help="last day (default: today)",
        )
    if "transport" in parameters:
        fetch_kwargs = {
            "dest": "transport",
            "action": "store_const",
            "const": HttpTransport(ENDPOINTS),
        }
        parser.add_argument(
            "--fetch",
            **fetch_kwargs,
            help="ask the providers instead of reading the table 'payloads'"
        )
    if "csv" in parameters:
        parser.add_argument(
            "--csv",
            nargs="+",
            default=(),
            help="files or folders of staged CSV series to take over",
        )
    parser.add_argument("--output", help="new folder for the whole result")
    parser.add_argument(
        "--format",
        choices=["parquet", "csv"],
        default="parquet",
        help="format of --output",
    )
