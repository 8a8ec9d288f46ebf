"""Run the shop's jobs from a shell or a scheduler. Connection settings come from the environment."""

import argparse
import logging
import os
from collections.abc import Sequence

from smeltery.cli import reports, stages, streams, tables
from smeltery.cli.options import Commands, add_key_value_option
from smeltery.cli.settings import object_store_from_env
from smeltery.session import build_session
from smeltery.validation import JobError


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Expected errors exit with a message instead of a stack trace."""
    parser = argparse.ArgumentParser(prog="smeltery", description=__doc__)
    add_key_value_option(parser, "--conf", "a Spark setting")
    commands = Commands(parser)
    for group in (stages, reports, streams, tables):
        group.register(commands)
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("smeltery").setLevel(logging.INFO)
    try:
        store = object_store_from_env(os.environ)
        spark_conf = (store.spark_settings() if store else {}) | dict(options.conf)
        options.run(build_session(f"smeltery {options.command}", spark_conf), options)
    except (JobError, FileNotFoundError) as error:
        raise SystemExit(f"smeltery: {error}") from error
