"""Argument parsing, logging and Spark session setup for a CLI with subcommands."""

import argparse
import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

import rillwork
from rillwork.cli.options import Command
from rillwork.session import build_session

LOG_LEVELS = ("DEBUG", "INFO", "WARNING")


class Program(NamedTuple):
    name: str
    description: str
    commands: Sequence[Command]

    def build_parser(self) -> argparse.ArgumentParser:
        """Build the argument parser. Each subcommand stores its handler as `run` in the parsed options."""
        parser = argparse.ArgumentParser(prog=self.name, description=self.description)
        parser.add_argument(
            "--master", help="Spark master URL; by default spark-submit decides"
        )
        parser.add_argument(
            "--log-level", choices=LOG_LEVELS, default="INFO", help="of the job's log"
        )
        subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
        for command in self.commands:
            summary = command.run.__doc__
            subparser = subparsers.add_parser(
                command.name,
                help=summary,
                description=summary,
                epilog=command.epilog,
                formatter_class=argparse.RawDescriptionHelpFormatter,
            )
            subparser.set_defaults(run=command.run)
            for add_option in command.options:
                add_option(subparser)
        return parser

    def run(
        self, argv: Sequence[str] | None = None, spark: SparkSession | None = None
    ) -> None:
        """Parse `argv` and run the selected command. If `spark` is omitted, build a session with library defaults."""
        options = self.build_parser().parse_args(argv)
        logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
        logging.getLogger(rillwork.__name__).setLevel(options.log_level)
        options.run(spark or build_session(master=options.master), options)
