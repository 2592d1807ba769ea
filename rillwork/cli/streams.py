"""Commands for streaming jobs over text, key-value pairs, ticks, the feed and log files."""

from argparse import Namespace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rillwork.cli.options import (
    DELAY_OPTION,
    STRICT_OPTION,
    WINDOW_OPTION,
    Command,
    mutually_exclusive,
    option,
)
from rillwork.cli.running import RUN_OPTIONS, WALL_CLOCK_OPTION, run_job
from rillwork.jobs.feed import (
    DEFAULT_LATENESS_MS,
    CorrectedSumJob,
    DelayMonitorJob,
    EventTimeSumJob,
    MicroBatchSumJob,
)
from rillwork.jobs.logs import FolderIngestJob, LogWindowCountJob
from rillwork.jobs.pairs import (
    DEFAULT_IDLE_MS,
    DEFAULT_WINDOW_SIZE,
    DEFAULT_TIMEOUT_WINDOW_SIZE,
    CountAverageJob,
    CountTimeoutJob,
)
from rillwork.jobs.text import RunningWordCountJob, WordCountTableJob
from rillwork.jobs.ticks import (
    DEFAULT_LAG_MS,
    DEFAULT_SLIDING_MS,
    KeyedWindowSumJob,
    SlidingSumJob,
)
from rillwork.operators.lateness import EventWindows
from rillwork.operators.windows import DEFAULT_WINDOW_MS
from rillwork.schemas import (
    FEED_SCHEMA,
    LOG_SCHEMA,
    PAIR_SCHEMA,
    TEXT_SCHEMA,
    TICK_SCHEMA,
)
from rillwork.sinks.callbacks import BatchSink, print_sink
from rillwork.sinks.tables import SnapshotTable
from rillwork.sources.generators import generate_feed, generate_ticks, streaming_counter
from rillwork.sources.lines import (
    read_feed_from_folder,
    read_feed_from_socket,
    watch_folder,
)
from rillwork.sources.replay import ReplaySource
from rillwork.sources.tables import stream_parquet
from rillwork.streaming.job import StreamJob

Source = DataFrame | ReplaySource


def running_word_count(spark: SparkSession, options: Namespace) -> None:
    """Emit the running count for each occurrence of a word in a text stream."""
    _run_stream_job(
        RunningWordCountJob,
        _open_input(spark, options, TEXT_SCHEMA),
        options,
        sink=_get_print_sink(options),
    )


def word_count_table(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update a word count table from a text stream."""
    _run_stream_job(
        WordCountTableJob, _open_input(spark, options, TEXT_SCHEMA), options
    )


def count_average(spark: SparkSession, options: Namespace) -> None:
    """Average values per key in count-based windows, exporting pending values at end of input."""
    source = _open_input(spark, options, PAIR_SCHEMA)
    state_df = (
        SnapshotTable(spark, options.initial_state).read()
        if options.initial_state
        else None
    )
    job = _run_stream_job(
        CountAverageJob,
        source,
        options,
        size=options.size,
        initial_state=state_df,
        sink=_get_print_sink(options),
    )
    if options.until == "end":
        job.export_pending()


def count_timeout(spark: SparkSession, options: Namespace) -> None:
    """Average values per key in count-based windows, flushing partial windows after an idle timeout."""
    _run_stream_job(
        CountTimeoutJob,
        _open_input(spark, options, PAIR_SCHEMA),
        options,
        size=options.size,
        idle_ms=options.idle_ms,
    )


def event_time_sum(spark: SparkSession, options: Namespace) -> None:
    """Sum a feed of timestamped values in event-time windows, dropping late records."""
    source = _open_feed_source(spark, options)
    _run_stream_job(
        EventTimeSumJob,
        source,
        options,
        windows=_build_event_windows(options),
        strict=options.strict,
        sink=_get_print_sink(options),
    )


def corrected_sum(spark: SparkSession, options: Namespace) -> None:
    """Sum the feed in event-time windows, updating published sums with records within the allowed lateness."""
    source = _open_feed_source(spark, options)
    windows = _build_event_windows(options)
    _run_stream_job(
        CorrectedSumJob,
        source,
        options,
        windows=windows,
        lateness_ms=options.lateness_ms,
        strict=options.strict,
    )


def micro_batch_sum(spark: SparkSession, options: Namespace) -> None:
    """Sum the feed in event-time windows with a watermark that advances only between micro-batches."""
    _run_stream_job(
        MicroBatchSumJob,
        _open_feed_source(spark, options),
        options,
        windows=_build_event_windows(options),
    )


def delay_monitor(spark: SparkSession, options: Namespace) -> None:
    """Track hourly quantiles of the feed's delivery delay."""
    _run_stream_job(DelayMonitorJob, _open_feed_source(spark, options), options)


def keyed_window_sum(spark: SparkSession, options: Namespace) -> None:
    """Sum ticks per key in tumbling windows."""
    window_kwargs = {
        "window_ms": options.window_ms,
        "lag_ms": options.lag_ms,
        "wall_clock": options.wall_clock,
    }
    _run_stream_job(
        KeyedWindowSumJob,
        _open_tick_source(spark, options),
        options,
        **window_kwargs,
        sink=_get_print_sink(options, "total"),
    )


def sliding_sum(spark: SparkSession, options: Namespace) -> None:
    """Sum and average ticks per key in sliding windows."""
    window_kwargs = {
        "window_ms": options.window_ms,
        "slide_ms": options.slide_ms,
        "lag_ms": options.lag_ms,
    }
    _run_stream_job(
        SlidingSumJob, _open_tick_source(spark, options), options, **window_kwargs
    )


def log_window_count(spark: SparkSession, options: Namespace) -> None:
    """Watch a directory of log files and count each word in processing-time windows."""
    source = watch_folder(spark, options.watch)
    window_kwargs = {"window_ms": options.window_ms, "wall_clock": True}
    _run_stream_job(
        LogWindowCountJob,
        source,
        options,
        **window_kwargs,
        strict=options.strict,
        sink=_get_print_sink(options),
    )


def log_ingest(spark: SparkSession, options: Namespace) -> None:
    """Ingest each log file into a raw table once, skipping hidden files."""
    source = (
        watch_folder(spark, options.watch)
        if options.watch
        else _open_input(spark, options, LOG_SCHEMA, "found_at")
    )
    _run_stream_job(FolderIngestJob, source, options)


def _run_stream_job[Job: StreamJob](
    kind: type[Job], source: Source, options: Namespace, **settings: Any
) -> Job:
    replay_source = source if isinstance(source, ReplaySource) else None
    job = kind(
        replay_source.stream if replay_source else source, options.output, **settings
    )
    run_job(job, options, replay_source)
    return job


def _open_input(
    spark: SparkSession,
    options: Namespace,
    schema: str,
    arrival_column: str = "arrived_at",
) -> Source:
    if options.period_ms:
        return ReplaySource(
            spark.read.schema(schema).parquet(options.input),
            arrival_column,
            options.output,
            options.period_ms,
        )
    return stream_parquet(spark, options.input, schema, **dict(options.source_option))


def _get_print_sink(options: Namespace, column: str = "printed") -> BatchSink | None:
    return print_sink(column) if options.print else None


def _build_event_windows(options: Namespace) -> EventWindows:
    return EventWindows(options.window_ms, options.delay_ms)


def _open_tick_source(spark: SparkSession, options: Namespace) -> Source:
    if options.input:
        return _open_input(spark, options, TICK_SCHEMA)
    return generate_ticks(streaming_counter(spark, options.generate))


def _open_feed_source(spark: SparkSession, options: Namespace) -> Source:
    if options.input:
        return _open_input(spark, options, FEED_SCHEMA)
    if options.spool:
        return read_feed_from_folder(spark, options.spool)
    if options.socket:
        host, _, port = options.socket.rpartition(":")
        return read_feed_from_socket(spark, host, int(port))
    return generate_feed(streaming_counter(spark, options.generate))


_PRINT_OPTION = option(
    "--print",
    "print results to the executors' logs instead of to text files",
    action="store_true",
)
_LAG_OPTION = option(
    "--lag-ms",
    "how far one source may lag behind another",
    type=int,
    default=DEFAULT_LAG_MS,
)
_GENERATE_OPTION = option("--generate", "make up this many rows per second", type=int)
_TEXT_OPTION = option("--input", "Parquet folder of text lines", required=True)
_PAIRS_OPTION = option("--input", "Parquet folder of keyed pairs", required=True)
_TICKS_OPTION = mutually_exclusive(
    option("--input", "Parquet folder of ticks"), _GENERATE_OPTION
)
_FEED_OPTION = mutually_exclusive(
    option("--input", "Parquet folder of recorded feed lines"),
    option("--spool", "folder of text files"),
    option("--socket", "HOST:PORT of a line server"),
    _GENERATE_OPTION,
)
_WATCH_FOLDER_HELP = "folder in which log files turn up"

COMMANDS = (
    Command(
        "running-word-count",
        running_word_count,
        [_TEXT_OPTION, _PRINT_OPTION, *RUN_OPTIONS],
    ),
    Command("word-count-table", word_count_table, [_TEXT_OPTION, *RUN_OPTIONS]),
    Command(
        "count-average",
        count_average,
        [
            _PAIRS_OPTION,
            option(
                "--size", "values per window", type=int, default=DEFAULT_WINDOW_SIZE
            ),
            option("--initial-state", "the folder `pending` of an earlier deployment"),
            _PRINT_OPTION,
            *RUN_OPTIONS,
        ],
    ),
    Command(
        "count-timeout",
        count_timeout,
        [
            _PAIRS_OPTION,
            option(
                "--size",
                "values per window",
                type=int,
                default=DEFAULT_TIMEOUT_WINDOW_SIZE,
            ),
            option(
                "--idle-ms",
                "a longer pause flushes a key's window",
                type=int,
                default=DEFAULT_IDLE_MS,
            ),
            *RUN_OPTIONS,
        ],
    ),
    Command(
        "event-time-sum",
        event_time_sum,
        [
            _FEED_OPTION,
            WINDOW_OPTION,
            DELAY_OPTION,
            STRICT_OPTION,
            _PRINT_OPTION,
            *RUN_OPTIONS,
        ],
    ),
    Command(
        "corrected-sum",
        corrected_sum,
        [
            _FEED_OPTION,
            WINDOW_OPTION,
            DELAY_OPTION,
            option(
                "--lateness-ms",
                "how long a sum can be corrected",
                type=int,
                default=DEFAULT_LATENESS_MS,
            ),
            STRICT_OPTION,
            *RUN_OPTIONS,
        ],
    ),
    Command(
        "micro-batch-sum",
        micro_batch_sum,
        [_FEED_OPTION, WINDOW_OPTION, DELAY_OPTION, *RUN_OPTIONS],
    ),
    Command("delay-monitor", delay_monitor, [_FEED_OPTION, *RUN_OPTIONS]),
    Command(
        "keyed-window-sum",
        keyed_window_sum,
        [
            _TICKS_OPTION,
            WINDOW_OPTION,
            _LAG_OPTION,
            WALL_CLOCK_OPTION,
            _PRINT_OPTION,
            *RUN_OPTIONS,
        ],
    ),
    Command(
        "sliding-sum",
        sliding_sum,
        [
            _TICKS_OPTION,
            option(
                "--window-ms",
                "length of a window",
                type=int,
                default=DEFAULT_SLIDING_MS,
            ),
            option(
                "--slide-ms",
                "step from one window to the next",
                type=int,
                default=DEFAULT_WINDOW_MS,
            ),
            _LAG_OPTION,
            *RUN_OPTIONS,
        ],
    ),
    Command(
        "log-window-count",
        log_window_count,
        [
            option("--watch", _WATCH_FOLDER_HELP, required=True),
            WINDOW_OPTION,
            STRICT_OPTION,
            _PRINT_OPTION,
            *RUN_OPTIONS,
        ],
    ),
    Command(
        "log-ingest",
        log_ingest,
        [
            mutually_exclusive(
                option("--watch", _WATCH_FOLDER_HELP),
                option("--input", "Parquet folder of recorded polls"),
            ),
            *RUN_OPTIONS,
        ],
    ),
)
