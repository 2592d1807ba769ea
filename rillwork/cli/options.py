"""Declarative command definitions and shared CLI options."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from rillwork.operators.lateness import DEFAULT_WINDOWS
from rillwork.operators.readings import DEFAULT_SESSION_CONFIG, SessionConfig
from rillwork.operators.windows import DEFAULT_WINDOW_MS

Option = Callable[[ArgumentParser], object]


class Command(NamedTuple):
    """A CLI subcommand. The docstring of `run` is its help text, and `epilog` is shown after its options."""

    name: str
    run: Callable[[SparkSession, Namespace], None]
    options: Sequence[Option]
    epilog: str | None = None


def option(flag: str, description: str, **kwargs: Any) -> Option:
    """Define an `argparse` argument whose help text shows `description` and the default, if any."""
    help_text = (
        f"{description} (default: %(default)s)" if "default" in kwargs else description
    )
    return lambda parser: parser.add_argument(flag, help=help_text, **kwargs)


def mutually_exclusive(*alternatives: Option) -> Option:
    """Define a mutually exclusive group in which exactly one option is required."""

    def add_group(parser: ArgumentParser) -> None:
        group = parser.add_mutually_exclusive_group(required=True)
        for add_option in alternatives:
            add_option(group)

    return add_group


OUTPUT_OPTION = option(
    "--output", "shared folder for results, state and checkpoints", required=True
)
STRICT_OPTION = option(
    "--strict",
    "stop at a malformed line instead of quarantining it",
    action="store_true",
)
WINDOW_OPTION = option(
    "--window-ms", "length of a window", type=int, default=DEFAULT_WINDOW_MS
)
DELAY_OPTION = option(
    "--delay-ms",
    "how far the watermark trails",
    type=int,
    default=DEFAULT_WINDOWS.delay_ms,
)
THRESHOLD_OPTION = option(
    "--threshold",
    "readings above this intensity count",
    type=int,
    default=DEFAULT_SESSION_CONFIG.threshold,
)
SESSION_RULE_OPTIONS = (
    THRESHOLD_OPTION,
    option(
        "--gap-ms",
        "a longer silence ends a session",
        type=int,
        default=DEFAULT_SESSION_CONFIG.gap_ms,
    ),
    option(
        "--least-count",
        "readings that a reported session needs",
        type=int,
        default=DEFAULT_SESSION_CONFIG.least_count,
    ),
)


def build_session_rules(options: Namespace) -> SessionConfig:
    """Build a `SessionConfig` from the parsed `SESSION_RULE_OPTIONS`."""
    return SessionConfig(options.threshold, options.gap_ms, options.least_count)
