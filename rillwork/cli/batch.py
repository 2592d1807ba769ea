"""Batch commands that run once over bounded input."""

import datetime
import inspect
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from rillwork.cli.options import (
    OUTPUT_OPTION,
    SESSION_RULE_OPTIONS,
    STRICT_OPTION,
    Command,
    mutually_exclusive,
    option,
    build_session_rules,
)
from rillwork.jobs.pairs import DEFAULT_WINDOW_SIZE
from rillwork.jobs.quarantine import load_readings
from rillwork.jobs.sessions import SessionTable
from rillwork.jobs.text import echo_lines, write_word_count_updates
from rillwork.plans.catalog import get_all_plans, describe_plans
from rillwork.reports.totals import pair_averages
from rillwork.schemas import MESSAGE_SCHEMA, PAIR_SCHEMA, TEXT_SCHEMA
from rillwork.sinks.tables import publish_snapshot
from rillwork.sources.lines import create_lines_df, create_pairs_df

_LINES_OPTION = mutually_exclusive(
    option("--input", "Parquet table of text lines"),
    option("--lines", "the lines themselves", nargs="+"),
)
_MESSAGES_OPTION = option("--input", "Parquet table of topic messages", required=True)
_SHOW_OPTION = option("--show", "rows of the result to display", type=int, default=20)


def echo(spark: SparkSession, options: Namespace) -> None:
    """Write lines unchanged to a directory to smoke-test a deployment."""
    echo_lines(spark, _lines(spark, options), options.output).show(
        options.show, truncate=False
    )


def word_count(spark: SparkSession, options: Namespace) -> None:
    """Write the running count for each occurrence of a word."""
    write_word_count_updates(_lines(spark, options), options.output).show(
        options.show, truncate=False
    )


def average_pairs(spark: SparkSession, options: Namespace) -> None:
    """Average values per key in count-based windows over a table or a list of pairs."""
    if options.pairs:
        pairs_df = create_pairs_df(spark, options.pairs)
    else:
        pairs_df = spark.read.schema(PAIR_SCHEMA).parquet(options.input)
    publish_snapshot(
        pair_averages(pairs_df, options.size), f"{options.output}/windows"
    ).show(options.show, truncate=False)


def load_topic(spark: SparkSession, options: Namespace) -> None:
    """Parse stored topic messages into a readings table, quarantining malformed records."""
    load_readings(
        spark.read.schema(MESSAGE_SCHEMA).parquet(options.input),
        options.output,
        options.strict,
    )


def load_day(spark: SparkSession, options: Namespace) -> None:
    """Merge one day of messages into the session table."""
    session_table = SessionTable(
        spark, f"{options.output}/sessions", build_session_rules(options)
    )
    session_table.load_day(
        spark.read.schema(MESSAGE_SCHEMA).parquet(options.input), options.day
    )


def run_plan(spark: SparkSession, options: Namespace) -> None:
    """Run a job, report or model over a directory of recorded tables."""
    plan = get_all_plans()[options.name]
    output_kwargs = (
        {"output": options.output}
        if "output" in inspect.signature(plan).parameters
        else {}
    )
    result_df = plan(spark, options.tables, **output_kwargs)
    (
        publish_snapshot(result_df, f"{options.output}/result")
        if options.output
        else result_df
    ).show(options.show, truncate=False)


def _parse_pair(text: str) -> tuple[int, int]:
    key, value = text.split(",")
    return int(key), int(value)


def _lines(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.lines:
        return create_lines_df(spark, options.lines)
    return spark.read.schema(TEXT_SCHEMA).parquet(options.input)


COMMANDS = (
    Command("echo", echo, [_LINES_OPTION, OUTPUT_OPTION, _SHOW_OPTION]),
    Command("word-count", word_count, [_LINES_OPTION, OUTPUT_OPTION, _SHOW_OPTION]),
    Command(
        "average-pairs",
        average_pairs,
        [
            mutually_exclusive(
                option("--input", "Parquet table of keyed pairs"),
                option(
                    "--pairs",
                    "the pairs themselves, each as KEY,VALUE",
                    type=_parse_pair,
                    nargs="+",
                ),
            ),
            option(
                "--size", "values per window", type=int, default=DEFAULT_WINDOW_SIZE
            ),
            OUTPUT_OPTION,
            _SHOW_OPTION,
        ],
    ),
    Command(
        "load-readings", load_topic, [_MESSAGES_OPTION, OUTPUT_OPTION, STRICT_OPTION]
    ),
    Command(
        "load-day",
        load_day,
        [
            _MESSAGES_OPTION,
            option(
                "--day",
                "UTC day of arrival, as YYYY-MM-DD",
                type=datetime.date.fromisoformat,
                required=True,
            ),
            OUTPUT_OPTION,
            *SESSION_RULE_OPTIONS,
        ],
    ),
    Command(
        "plan",
        run_plan,
        [
            option(
                "name",
                "one of the plans below",
                choices=sorted(get_all_plans()),
                metavar="NAME",
            ),
            option("--tables", "folder of the recorded tables", required=True),
            option(
                "--output",
                "shared folder in which to keep the result and all that the plan writes",
            ),
            _SHOW_OPTION,
        ],
        epilog=describe_plans(),
    ),
)
