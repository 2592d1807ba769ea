"""Commands for streaming jobs that consume a topic. Each consumer group has its own directory under `--output`."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from rillwork.cli.options import (
    DELAY_OPTION,
    SESSION_RULE_OPTIONS,
    STRICT_OPTION,
    THRESHOLD_OPTION,
    WINDOW_OPTION,
    Command,
    mutually_exclusive,
    option,
    build_session_rules,
)
from rillwork.cli.running import RUN_OPTIONS, WALL_CLOCK_OPTION, run_job
from rillwork.jobs.index import SessionsToIndexJob, SharedIndexJob, TopicToIndexJob
from rillwork.jobs.sensors import (
    DEFAULT_JOIN_WINDOW_MS,
    DEFAULT_SILENCE_MS,
    LatestStateJob,
    PartitionWatermarkJob,
    SensorFeedJoinJob,
    SilenceAlertJob,
)
from rillwork.jobs.sessions import EventTimeSessionsJob, SessionAggregateJob
from rillwork.jobs.topic import ArchiveJob, ConsumeJob, DedupJob
from rillwork.operators.lateness import EventWindows
from rillwork.operators.readings import SessionConfig
from rillwork.paths import SharedPath
from rillwork.reports.sessions import intensity_profile
from rillwork.schemas import FEED_SCHEMA, INDEX_SCHEMA
from rillwork.sinks.index import (
    DEFAULT_INDEX_NAME,
    ElasticsearchIndex,
    Index,
    FileBackedIndex,
)
from rillwork.sources.tables import stream_parquet
from rillwork.sources.topics import EARLIEST, LATEST, Subscription
from rillwork.streaming.job import StreamJob


def topic_to_index(spark: SparkSession, options: Namespace) -> None:
    """Upsert every message of a topic into a search index."""
    _run_topic_job(
        TopicToIndexJob.subscribe(
            spark, _build_subscription(options), options.output, _index(spark, options)
        ),
        options,
    )


def sessions_to_index(spark: SparkSession, options: Namespace) -> None:
    """Sessionise above-threshold sensor readings and upsert the session summaries into a search index."""
    job = SessionsToIndexJob.subscribe(
        spark,
        _build_subscription(options),
        options.output,
        _index(spark, options),
        rules=build_session_rules(options),
        strict=options.strict,
        wall_clock=options.wall_clock,
    )
    _run_topic_job(job, options)


def shared_index(spark: SparkSession, options: Namespace) -> None:
    """Run the message writer and the session writer together on one topic and one index."""
    index = _index(spark, options)
    settings = {"rules": build_session_rules(options), "wall_clock": options.wall_clock}
    _run_topic_job(
        SharedIndexJob.subscribe(
            spark, _build_subscription(options), options.output, index, **settings
        ),
        options,
    )


def consume(spark: SparkSession, options: Namespace) -> None:
    """Append the messages read by a consumer group to a table."""
    _run_topic_job(
        ConsumeJob(spark, _build_subscription(options), options.output), options
    )


def archive(spark: SparkSession, options: Namespace) -> None:
    """Write a raw archive and a table of above-threshold readings in a single pass over the topic."""
    _run_topic_job(
        ArchiveJob(
            *_open_subscription(spark, options), rules=SessionConfig(options.threshold)
        ),
        options,
    )


def dedup(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate redelivered messages so that each is stored exactly once."""
    _run_topic_job(DedupJob(*_open_subscription(spark, options)), options)


def latest_state(spark: SparkSession, options: Namespace) -> None:
    """Track each user's latest location and intensity."""
    _run_topic_job(LatestStateJob(*_open_subscription(spark, options)), options)


def silence_alerts(spark: SparkSession, options: Namespace) -> None:
    """Emit an alert when a user's device stops sending readings."""
    messages_df, output_dir = _open_subscription(spark, options)
    _run_topic_job(
        SilenceAlertJob(
            messages_df,
            output_dir,
            silence_ms=options.silence_ms,
            wall_clock=options.wall_clock,
        ),
        options,
    )


def event_time_sessions(spark: SparkSession, options: Namespace) -> None:
    """Sessionise readings by device event time, updating sessions as late readings arrive."""
    _run_topic_job(
        EventTimeSessionsJob(
            *_open_subscription(spark, options), rules=build_session_rules(options)
        ),
        options,
    )


def session_profiles(spark: SparkSession, options: Namespace) -> None:
    """Publish the mean, spread and peak of each session's intensity when the session closes."""
    session_config = build_session_rules(options)
    job = SessionAggregateJob(
        *_open_subscription(spark, options),
        aggregate=intensity_profile(),
        having=session_config.is_reported(),
        rules=session_config,
        wall_clock=options.wall_clock,
    )
    _run_topic_job(job, options)


def location_windows(spark: SparkSession, options: Namespace) -> None:
    """Sum readings per location in event-time windows, using the slowest partition's watermark."""
    messages_df, output_dir = _open_subscription(spark, options)
    windows = EventWindows(options.window_ms, options.delay_ms)
    _run_topic_job(
        PartitionWatermarkJob(
            messages_df, output_dir, partitions=options.partitions, windows=windows
        ),
        options,
    )


def sensor_feed_join(spark: SparkSession, options: Namespace) -> None:
    """Join each location's above-threshold readings with the feed level in the same window."""
    messages_df, output_dir = _open_subscription(spark, options)
    feed_df = stream_parquet(spark, options.feed, FEED_SCHEMA)
    session_config = SessionConfig(options.threshold)
    _run_topic_job(
        SensorFeedJoinJob(
            messages_df,
            feed_df,
            output_dir,
            window_ms=options.window_ms,
            rules=session_config,
        ),
        options,
    )


def _run_topic_job(job: StreamJob, options: Namespace) -> None:
    run_job(
        job, options, _build_subscription(options).replay(job.spark, options.output)
    )


def _build_subscription(options: Namespace) -> Subscription:
    reader_kwargs = {
        "options": dict(options.source_option),
        "period_ms": options.period_ms,
    }
    return Subscription(
        options.topic,
        options.group,
        options.start,
        options.servers,
        options.tables,
        **reader_kwargs,
    )


def _open_subscription(
    spark: SparkSession, options: Namespace
) -> tuple[DataFrame, SharedPath]:
    subscription = _build_subscription(options)
    return subscription.open(spark, options.output), subscription.folder(
        spark, options.output
    )


def _parse_start_position(text: str) -> str | int:
    return text if text in (EARLIEST, LATEST) else int(text)


def _index(spark: SparkSession, options: Namespace) -> Index:
    if options.index_nodes:
        if options.existing:
            raise SystemExit(
                "--existing applies only to an index that is kept in a folder"
            )
        return ElasticsearchIndex(options.index_nodes, options.index_name)
    index = FileBackedIndex(spark, options.index_folder, options.index_name)
    if options.existing:
        index.load(spark.read.schema(INDEX_SCHEMA).parquet(options.existing))
    return index


_TOPIC_OPTIONS = (
    option("--topic", "name of the topic", required=True),
    option("--group", "consumer group", required=True),
    option(
        "--start",
        "for a new group: earliest, latest or epoch milliseconds",
        type=_parse_start_position,
        default=LATEST,
    ),
    mutually_exclusive(
        option("--servers", "Kafka brokers"),
        option("--tables", "folder that holds the topic as TOPIC.parquet"),
    ),
)
_INDEX_OPTIONS = (
    mutually_exclusive(
        option("--index-folder", "shared folder that keeps the index"),
        option("--index-nodes", "search cluster"),
    ),
    option("--index-name", "name of the index", default=DEFAULT_INDEX_NAME),
    option(
        "--existing", "Parquet table of documents from which a new stored index starts"
    ),
)
_PARTITIONS_OPTION = option(
    "--partitions", "all partitions of the topic", type=int, nargs="+", required=True
)

COMMANDS = (
    Command(
        "topic-to-index",
        topic_to_index,
        [*_TOPIC_OPTIONS, *_INDEX_OPTIONS, *RUN_OPTIONS],
    ),
    Command(
        "sessions-to-index",
        sessions_to_index,
        [
            *_TOPIC_OPTIONS,
            *_INDEX_OPTIONS,
            *SESSION_RULE_OPTIONS,
            STRICT_OPTION,
            WALL_CLOCK_OPTION,
            *RUN_OPTIONS,
        ],
    ),
    Command(
        "shared-index",
        shared_index,
        [
            *_TOPIC_OPTIONS,
            *_INDEX_OPTIONS,
            *SESSION_RULE_OPTIONS,
            WALL_CLOCK_OPTION,
            *RUN_OPTIONS,
        ],
    ),
    Command("consume", consume, [*_TOPIC_OPTIONS, *RUN_OPTIONS]),
    Command("archive", archive, [*_TOPIC_OPTIONS, THRESHOLD_OPTION, *RUN_OPTIONS]),
    Command("dedup", dedup, [*_TOPIC_OPTIONS, *RUN_OPTIONS]),
    Command("latest-state", latest_state, [*_TOPIC_OPTIONS, *RUN_OPTIONS]),
    Command(
        "silence-alerts",
        silence_alerts,
        [
            *_TOPIC_OPTIONS,
            option(
                "--silence-ms",
                "a longer silence raises an alert",
                type=int,
                default=DEFAULT_SILENCE_MS,
            ),
            WALL_CLOCK_OPTION,
            *RUN_OPTIONS,
        ],
    ),
    Command(
        "event-time-sessions",
        event_time_sessions,
        [*_TOPIC_OPTIONS, *SESSION_RULE_OPTIONS, *RUN_OPTIONS],
    ),
    Command(
        "session-profiles",
        session_profiles,
        [*_TOPIC_OPTIONS, *SESSION_RULE_OPTIONS, WALL_CLOCK_OPTION, *RUN_OPTIONS],
    ),
    Command(
        "location-windows",
        location_windows,
        [
            *_TOPIC_OPTIONS,
            _PARTITIONS_OPTION,
            WINDOW_OPTION,
            DELAY_OPTION,
            *RUN_OPTIONS,
        ],
    ),
    Command(
        "sensor-feed-join",
        sensor_feed_join,
        [
            *_TOPIC_OPTIONS,
            option("--feed", "Parquet folder of recorded feed lines", required=True),
            option(
                "--window-ms",
                "length of a window",
                type=int,
                default=DEFAULT_JOIN_WINDOW_MS,
            ),
            THRESHOLD_OPTION,
            *RUN_OPTIONS,
        ],
    ),
)
