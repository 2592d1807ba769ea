"""Run streaming jobs from the command line. Rerunning with the same `--output` resumes where the job stopped."""

import signal
import threading
from argparse import Namespace

from rillwork.cli.options import OUTPUT_OPTION, option
from rillwork.sinks.commits import record_or_validate_settings
from rillwork.sources.replay import ReplaySource
from rillwork.streaming.job import DEFAULT_POLL_MS, StreamJob

STOP_SIGNALS = (signal.SIGINT, signal.SIGTERM)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


RUN_OPTIONS = (
    OUTPUT_OPTION,
    option(
        "--until",
        "run until stopped by a signal, until caught up with the input, or to its end, which closes all windows",
        choices=["stopped", "caught-up", "end"],
        default="stopped",
    ),
    option(
        "--poll-ms", "how often to look for input", type=int, default=DEFAULT_POLL_MS
    ),
    option(
        "--source-option",
        "for Spark's reader of a Parquet input or a topic, such as maxBytesPerTrigger=50g; may be repeated",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    ),
    option(
        "--period-ms",
        "take a recorded input in steps of this much arrival time, each of them saved",
        type=int,
    ),
)
WALL_CLOCK_OPTION = option(
    "--wall-clock",
    "follow the real clock instead of recorded arrival times",
    action="store_true",
)


def run_job(
    job: StreamJob, options: Namespace, replay_source: ReplaySource | None = None
) -> None:
    """Run `job` as configured by `RUN_OPTIONS`. On a stop signal, the current micro-batch completes first.

    `replay_source` is the job's input when `--period-ms` is set.
    """
    if options.period_ms is not None and (
        replay_source is None or job.clock.wall or options.until == "stopped"
    ):
        raise SystemExit(
            "--period-ms must be positive, and needs recorded arrival times and --until caught-up or end"
        )
    # Replay periods are copies of the input, so switching to or from replay would reprocess every row.
    record_or_validate_settings(
        job.folder / "input", in_periods=replay_source is not None
    )
    if replay_source:
        replay_source.feed(job)
    if options.until == "end":
        job.finish()
    elif options.until == "caught-up":
        job.catch_up()
    else:
        stop_requested = threading.Event()
        previous_handlers = {
            signum: signal.signal(signum, lambda *_: stop_requested.set())
            for signum in STOP_SIGNALS
        }
        try:
            job.start(options.poll_ms).wait(until=stop_requested.is_set)
        finally:
            for signum, handler in previous_handlers.items():
                signal.signal(signum, handler)
