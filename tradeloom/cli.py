"""Command-line interface. Each job is a subcommand with arguments derived from its Python signature."""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from tradeloom.plans import (
    dictionaries,
    graph_loads,
    loop_reports,
    loop_tables,
    transaction_files,
    year_slices,
)
from tradeloom.queries.catalog import run_query
from tradeloom.session import build_session
from tradeloom.sources.folders import scratch_scope
from tradeloom.sources.trade_source import JdbcSource, Source
from tradeloom.streaming import corrections, ingest, monitors
from tradeloom.streaming.job import StreamJob

COMMANDS: dict[str, Callable[..., object]] = {
    "generate": transaction_files.generate_transaction_file,
    "export": transaction_files.export_transactions_csv,
    "validate": transaction_files.validate_transaction_files,
    "validate-edges": transaction_files.validate_edge_files,
    "prepare-edges": transaction_files.prepare_edge_file,
    "prepare-exported-edges": transaction_files.prepare_exported_edges,
    "extract": year_slices.extract_in_slices,
    "save-by-year": year_slices.save_edges_by_year,
    "reload-year": year_slices.reload_year,
    "save-graph": graph_loads.save_graph,
    "load-trades": graph_loads.load_graph_from_table,
    "load-edge-files": graph_loads.load_graph_from_edge_csv,
    "merge-vertices": graph_loads.merge_edge_vertices,
    "append-edges": graph_loads.append_priced_edges,
    "upsert-trades": graph_loads.upsert_trades,
    "compact-edges": graph_loads.compact_edges,
    "unify-countries": graph_loads.unify_country_keys,
    "index-edges": dictionaries.index_edges,
    "extend-dictionary": dictionaries.extend_dictionary,
    "sampled-report": loop_reports.sampled_loop_report,
    "category-report": loop_reports.category_loop_report,
    "evidence-report": loop_reports.loop_evidence_report,
    "csv-to-report": loop_reports.csv_to_loop_report,
    "find-loops": loop_tables.write_loop_table,
    "refresh-loops": loop_tables.refresh_loop_table,
    "stream-feed": ingest.FeedIngestion,
    "stream-files": ingest.TransactionFileStream,
    "stream-first-deliveries": ingest.FirstDeliveries,
    "stream-loops": ingest.LoopStream,
    "stream-current-trades": corrections.CurrentTradesJob,
    "stream-route-totals": corrections.RouteTotalsJob,
    "stream-exports": monitors.SlidingExportsJob,
    "stream-new-countries": monitors.UnknownCountriesJob,
    "stream-ladder-tops": monitors.TopPricesJob,
    "stream-alerts": monitors.RoundTripAlertsJob,
    "query": run_query,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tradeloom").setLevel(logging.INFO)
    spark = build_session(
        options.pop("master"),
        dict(setting.split("=", 1) for setting in options.pop("conf")),
    )
    with scratch_scope(spark):
        result = COMMANDS[options.pop("command")](spark, **options)
    if isinstance(result, StreamJob):
        result.run()


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, mapping each job's keyword-only parameters to options and the rest to positional arguments."""
    parser = argparse.ArgumentParser(
        prog="tradeloom", description="Trade-network jobs on Apache Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name != "spark":
                _add_argument(subparser, parameter)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    type_args = typing.get_args(parameter.annotation) or (parameter.annotation,)
    if parameter.annotation == Source:
        options = {
            "type": _parse_source,
            "help": "a Parquet table, or @FILE with a database's url and options as JSON",
        }
    elif typing.get_origin(parameter.annotation) is typing.Literal:
        options = {"choices": type_args}
    elif type_args[0] is bool:
        options = {"action": argparse.BooleanOptionalAction}
    else:
        options = {"type": date.fromisoformat if type_args[0] is date else type_args[0]}

    flag = "--" + parameter.name.replace("_", "-")
    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name, **options)
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, required=True, **options)
    else:
        parser.add_argument(
            flag, default=parameter.default, help="default: %(default)s", **options
        )


def _parse_source(text: str) -> Source:
    """Parse a Parquet path or an @FILE reference to a JSON file of JDBC settings.

    Using a file keeps connection details out of process lists and shell history.
    """
    return (
        JdbcSource(**json.loads(Path(text[1:]).read_text()))
        if text.startswith("@")
        else text
    )
