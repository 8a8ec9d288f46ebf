"""Argument parsing helpers shared by all commands."""

import argparse
import os
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from smeltery.functions.times import as_utc
from smeltery.plans.daily import LayerPaths

Command = Callable[[SparkSession, argparse.Namespace], None]


class Commands:
    """Subcommand registry for an argument parser."""

    def __init__(self, parser: argparse.ArgumentParser) -> None:
        self._subparsers = parser.add_subparsers(
            dest="command", required=True, metavar="COMMAND"
        )

    def add(
        self, name: str, command: Command, on_layers: bool = True
    ) -> argparse.ArgumentParser:
        """Register a command, using its docstring as help text, and return its subparser."""
        parser = self._subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        parser.set_defaults(run=command)
        if on_layers:
            parser.add_argument(
                "--root",
                default=os.environ.get("SMELTERY_ROOT"),
                help="folder or URI of the layers",
            )
        return parser


def get_layers(options: argparse.Namespace) -> LayerPaths:
    """Return the layer paths under `--root`."""
    return LayerPaths.under(options.root)


def add_now_option(parser: argparse.ArgumentParser) -> None:
    """Add `--now`, which lets a job be rerun as of an earlier time."""
    parser.add_argument(
        "--now",
        type=utc_time,
        default=as_utc(datetime.now(timezone.utc)),
        metavar="TIME",
        help="the time to take for the present; UTC unless it has a zone",
    )


def add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    """Add a repeatable `KEY=VALUE` option, parsed into a list of (key, value) tuples."""

    def parse_key_value(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    parser.add_argument(
        flag,
        type=parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


def utc_time(text: str) -> datetime:
    """Parse an ISO timestamp into a naive UTC datetime, assuming UTC if it has no offset."""
    return as_utc(datetime.fromisoformat(text))
