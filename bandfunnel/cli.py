"""Command-line interface. Options and help text are generated from each job's signature and docstring."""

import argparse
import inspect
import shlex
from collections.abc import Sequence
from dataclasses import astuple, is_dataclass
from datetime import date, datetime
from typing import Any

from pyspark.sql import SparkSession

from bandfunnel.catalog import standard_queries
from bandfunnel.commands import COMMANDS, STREAMS
from bandfunnel.domain import FUNNEL_KINDS, Band, TimeWindow
from bandfunnel.sources.exports import OnError


class _RangeAction(argparse.Action):
    """Argparse action that instantiates the class in ``const`` from an option's two values."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        try:
            setattr(namespace, self.dest, self.const(*values))
        except ValueError as error:
            raise argparse.ArgumentError(self, str(error)) from error


_BAND_ARG = {
    "action": _RangeAction,
    "const": Band,
    "nargs": 2,
    "type": float,
    "metavar": ("MIN", "MAX"),
}
_WINDOW_ARG = {
    **_BAND_ARG,
    "const": TimeWindow,
    "type": datetime.fromisoformat,
    "metavar": ("START", "END"),
}
_TEXT_INPUT_ARG = {
    "action": "append",
    "nargs": 3,
    "metavar": ("NAME", "PATH", "SCHEMA"),
}
_STAGED_INPUT_ARG = {"action": "append", "nargs": 2, "metavar": ("NAME", "PATH")}
_FLAG_ARG = {"action": argparse.BooleanOptionalAction}

# Maps each job parameter to its option name, help text and add_argument() kwargs.
_OPTIONS: dict[str, tuple[str, str, dict[str, Any]]] = {
    "query": (
        "query",
        "a name from 'bandfunnel list'",
        {"choices": standard_queries(), "metavar": "QUERY"},
    ),
    "statement": ("statement", "SQL text, with :name for each parameter", {}),
    "stream": ("stream", "the job to run", {"choices": STREAMS}),
    "band": ("--band", "the audience's KPI band, ends included", _BAND_ARG),
    "slab_band": (
        "--slab-band",
        "the slab summary's KPI band, ends included",
        _BAND_ARG,
    ),
    "window": (
        "--window",
        "the events' times, ends included, as in '2014-12-01 05:36:55'",
        _WINDOW_ARG,
    ),
    "kind": ("--kind", "what the funnel counts", {"choices": FUNNEL_KINDS}),
    "kpi_path": ("--kpis", "the KPI export: a text file, folder or glob", {}),
    "event_path": ("--events", "the event export: a text file, folder or glob", {}),
    "export_path": ("--export", "any export: a text file, folder or glob", {}),
    "consumer_path": ("--consumers", "the consumer table, as Parquet", {}),
    "tables": ("--tables", "the folder that holds each table as <name>.parquet", {}),
    "staged_kpi_path": ("--staged-kpis", "the folder that stage-kpis wrote", {}),
    "staged_event_path": ("--staged-events", "the folder that stage-events wrote", {}),
    "text_inputs": (
        "--text",
        "a text export, typed as in 'id string, kpi double'; may be repeated",
        _TEXT_INPUT_ARG,
    ),
    "staged_inputs": (
        "--staged",
        "a staged or other Parquet table; may be repeated",
        _STAGED_INPUT_ARG,
    ),
    "update_path": ("--updates", "all KPI updates, as Parquet", {}),
    "load_path": ("--load", "the new rows, as Parquet", {}),
    "inbox_path": ("--inbox", "the folder in which files arrive", {}),
    "store_path": ("--store", "the folder in which the job keeps its tables", {}),
    "output_path": ("--output", "the folder to write", {}),
    "output_format": (
        "--format",
        "Parquet, one text file or several",
        {"choices": ("parquet", "text", "text-parts")},
    ),
    "first_day": (
        "--first-day",
        "the first day to keep, as in 2014-11-10",
        {"type": date.fromisoformat},
    ),
    "min_parts": (
        "--min-parts",
        "the fewest loads in a day that is compacted",
        {"type": int},
    ),
    "positions": (
        "--positions",
        "the fields to read as kpi1, kpi2, ...; the id is 0",
        {"nargs": "+", "type": int},
    ),
    "on_error": (
        "--on-error",
        "what a malformed line does",
        {"type": OnError, "choices": list(OnError)},
    ),
    "zone": ("--zone", "the zone of the clocks that timed the events", {}),
    "parameters": ("--parameters", "the statement's parameters, as a JSON object", {}),
    "max_files": (
        "--max-files",
        "the most files to write or, for a stream, to take per batch",
        {"type": int},
    ),
    "single_file": (
        "--single-file",
        "write one file instead of one per partition",
        _FLAG_ARG,
    ),
    "keep_running": (
        "--keep-running",
        "wait for further files instead of stopping after those present",
        _FLAG_ARG,
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "bandfunnel", description="Consumer KPI and marketing campaign analytics."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the standard queries.")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in _OPTIONS:
                _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    option, help_text, kwargs = _OPTIONS[parameter.name]
    if not option.startswith("--"):
        parser.add_argument(option, help=help_text, **kwargs)
    elif parameter.default is parameter.empty:
        parser.add_argument(
            option, dest=parameter.name, required=True, help=help_text, **kwargs
        )
    else:
        help_text += (
            ""
            if parameter.default is None
            else f" (default: {_format_cli_value(parameter.default)})"
        )
        parser.add_argument(
            option,
            dest=parameter.name,
            default=parameter.default,
            help=help_text,
            **kwargs,
        )


def _format_cli_value(value: Any) -> str:
    """Format a value as it would be typed on the command line."""
    parts = astuple(value) if is_dataclass(value) else value
    return shlex.join(map(str, parts)) if isinstance(parts, tuple) else str(parts)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Master, sizing and ``spark.checkpoint.dir`` come from the cluster's configuration."""
    parser = _build_parser()
    arguments = vars(parser.parse_args(argv))
    command = arguments.pop("command")
    conf_entries = arguments.pop("conf")
    if not all("=" in entry for entry in conf_entries):
        parser.error("--conf takes KEY=VALUE")

    if command == "list":
        for name, query in standard_queries().items():
            print(f"{name:<28} {inspect.getdoc(query).splitlines()[0]}")
        return
    spark_conf = {"spark.ui.enabled": "false"} | dict(
        entry.split("=", 1) for entry in conf_entries
    )
    spark = (
        SparkSession.builder.appName(f"bandfunnel {command}")
        .config(map=spark_conf)
        .getOrCreate()
    )
    COMMANDS[command](spark, **arguments)
