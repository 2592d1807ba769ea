"""The `rillwork` command-line interface."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

import rillwork
from rillwork.cli import batch, streams, topic
from rillwork.cli.program import Program

PROGRAM = Program(
    "rillwork", rillwork.__doc__, (*streams.COMMANDS, *topic.COMMANDS, *batch.COMMANDS)
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the CLI. This is the console script entry point."""
    PROGRAM.run(argv, spark)
