"""Command-line interface. Each report or job is a subcommand that exposes its keyword arguments as options."""

import argparse
import dataclasses
import inspect
import json
import sys
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from types import UnionType
from typing import Any, Literal, get_args, get_origin, get_type_hints
from zoneinfo import ZoneInfo

from funnelworks import settings
from funnelworks.catalog import REPORTS, Report
from funnelworks.errors import FeedError, PublishRefused
from funnelworks.operators.ranking import sort_report
from funnelworks.periods import Period
from funnelworks.session import build_session
from funnelworks.sinks.snapshots import SnapshotTable
from funnelworks.storage import Location

_TEXT_PARSERS = {date: date.fromisoformat, Period: Period.parse}


def _unwrap_optional(type_hint: Any) -> Any:
    return get_args(type_hint)[0] if isinstance(type_hint, UnionType) else type_hint


def _convert(type_hint: Any, value: Any, default: Any = None) -> Any:
    """Convert a string or decoded JSON to ``type_hint``. Omitted dataclass fields are taken from ``default``."""
    type_hint = _unwrap_optional(type_hint)
    if type_hint in _TEXT_PARSERS:
        return _TEXT_PARSERS[type_hint](value)
    if get_origin(type_hint) is Mapping:
        return {
            key: _convert(get_args(type_hint)[1], item)
            for key, item in dict(value).items()
        }
    if dataclasses.is_dataclass(type_hint):
        fields = get_type_hints(type_hint)
        return dataclasses.replace(
            default,
            **{k: _convert(fields.get(k, str), v) for k, v in dict(value).items()},
        )
    return type_hint(value)


def _add_option(
    parser: argparse.ArgumentParser, name: str, type_hint: Any, default: Any
) -> None:
    flag = "--" + name.replace("_", "-")
    common_kwargs = {"default": default, "help": "default: %(default)s"}
    type_hint = _unwrap_optional(type_hint)

    def json_object(text: str) -> Any:
        return _convert(type_hint, json.loads(text), default)

    def day_range(text: str) -> Period:
        return Period.parse(text)

    if type_hint is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, **common_kwargs
        )
    elif get_origin(type_hint) is Sequence:
        (item_type,) = get_args(type_hint)
        parser.add_argument(
            flag,
            nargs="*",
            type=_TEXT_PARSERS.get(item_type, item_type),
            **common_kwargs,
        )
    elif get_origin(type_hint) is Literal:
        parser.add_argument(flag, choices=get_args(type_hint), **common_kwargs)
    elif type_hint is Period:
        parser.add_argument(
            flag, type=day_range, metavar="FIRST..LAST", **common_kwargs
        )
    elif get_origin(type_hint) is Mapping or dataclasses.is_dataclass(type_hint):
        parser.add_argument(flag, type=json_object, metavar="JSON", **common_kwargs)
    else:
        parser.add_argument(
            flag, type=_TEXT_PARSERS.get(type_hint, type_hint), **common_kwargs
        )


def _writes_own_output(report: Report) -> bool:
    return "output_dir" in inspect.signature(report).parameters


def build_parser(today: date) -> argparse.ArgumentParser:
    """Build the parser for all subcommands, with ``today`` as the default reporting date."""
    parser = argparse.ArgumentParser(
        "funnelworks", description="Paid-media and sales-funnel reports on Spark."
    )
    commands = parser.add_subparsers(dest="report", metavar="REPORT", required=True)
    for name, report in REPORTS.items():
        docstring = inspect.getdoc(report)
        command = commands.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        command.add_argument(
            "--data-dir", required=True, help="folder that holds the raw tables"
        )
        command.add_argument(
            "--output-dir",
            help="folder to publish in; without it the first rows are shown",
        )
        command.add_argument(
            "--master", help="Spark master; by default the one given to spark-submit"
        )
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        if not _writes_own_output(report):
            command.add_argument(
                "--format", choices=("parquet", "json", "csv"), default="parquet"
            )
            command.add_argument(
                "--order-by", metavar="COLUMNS", help="as in --order-by=-spend,fecha"
            )
        type_hints = get_type_hints(report)
        for option, default in (report.__kwdefaults__ or {}).items():
            _add_option(
                command,
                option,
                type_hints[option],
                today if option == "today" else default,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one report. Return exit code 1 if its input or output fails validation."""
    options = vars(
        build_parser(datetime.now(ZoneInfo(settings.TIME_ZONE)).date()).parse_args(argv)
    )
    spark = build_session(
        options.pop("master"),
        dict(setting.split("=", 1) for setting in options.pop("conf")),
    )
    report = REPORTS[options.pop("report")]
    output_dir = (
        options["output_dir"]
        if _writes_own_output(report)
        else options.pop("output_dir")
    )
    file_format = options.pop("format", None)
    order_by = options.pop("order_by", None)
    try:
        result = report(spark, **options)
    except (FeedError, PublishRefused) as error:
        print(f"funnelworks: {error}", file=sys.stderr)
        return 1
    if order_by:
        result = sort_report(result, order_by.split(","))
    if output_dir is None:
        result.show(truncate=40)
    elif not _writes_own_output(report):
        SnapshotTable(Location(spark, output_dir) / "report", file_format).publish(
            result
        )
    return 0
