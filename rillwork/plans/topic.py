"""Plans that consume and inspect the message topic.

A message is identified by its partition and offset. Delivery is at-least-once, so the same
message may appear in multiple rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.jobs.topic import (
    POSITION_COLUMNS,
    ArchiveJob,
    ConsumeJob,
    DedupJob,
    GroupCatchUp,
)
from rillwork.models.forecast import LoadForecast
from rillwork.reports.topic import consumer_lag, find_offset_gaps
from rillwork.scratch import resolve_output_folder
from rillwork.sources.tables import read_table, stream_table
from rillwork.sources.topics import Subscription


def topic_start_from_latest(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    joined_ms: int | None = None,
) -> DataFrame:
    """Start a new consumer at the latest offsets as of `joined_ms` (default: midpoint of the arrival time range).

    One row per delivery after the starting offsets. These are persisted once, so a restart does not skip messages
    that arrived while the consumer was down.
    """
    if joined_ms is None:
        arrived_ms = F.unix_millis("arrived_at")
        (min_plus_max_ms,) = (
            read_table(spark, tables, "topic_messages")
            .agg(F.min(arrived_ms) + F.max(arrived_ms))
            .first()
        )
        joined_ms = (min_plus_max_ms or 0) // 2
    subscription = Subscription(
        "topic_messages", group="newcomer", start=joined_ms, tables=tables
    )
    job = ConsumeJob(spark, subscription, resolve_output_folder(spark, output))
    return job.catch_up().messages.read().select(*POSITION_COLUMNS, "payload")


def topic_resume_from_commits(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Resume each stopped consumer group from its committed offsets and consume the backlog.

    One row per `group_name` and `topic_partition`, with the resume offset, the number of messages read and the
    `new_offset`. A group with no committed offset starts at the end of the partition.
    """
    job = GroupCatchUp(spark, resolve_output_folder(spark, output))
    return job.run(
        read_table(spark, tables, "topic_messages"),
        read_table(spark, tables, "topic_commits"),
    )


def topic_archive_tee(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fan out the topic to a raw archive and a table of strong readings, and return daily totals for both.

    One row per `arrival_day`, computed from the two output tables. The archive allows the messages to be
    reprocessed later with different rules.
    """
    job = ArchiveJob(
        stream_table(spark, tables, "topic_messages"),
        resolve_output_folder(spark, output),
    )
    return job.catch_up().daily_totals()


def topic_dedup_stream(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Deduplicate redelivered messages by partition and offset.

    One row per `topic_partition` and `topic_offset`. Identical payloads at different offsets are distinct
    messages and are all retained.
    """
    job = DedupJob(
        stream_table(spark, tables, "topic_messages"),
        resolve_output_folder(spark, output),
    )
    return (
        job.catch_up()
        .messages.read()
        .select(
            *POSITION_COLUMNS,
            F.unix_millis("arrived_at").alias("arrived_ms"),
            "payload"
        )
    )


def topic_consumer_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Compute consumer group lag at each commit and flag offset rewinds.

    One row per `commit_id`. `offset_lag` is the distance to the partition's end offset at commit time;
    `rewound` flags a committed offset lower than the group's previous one, which causes messages to be reread.
    """
    return consumer_lag(
        read_table(spark, tables, "topic_messages"),
        read_table(spark, tables, "topic_commits"),
    )


def topic_offset_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find offset ranges that were never delivered.

    One row per `topic_partition` and `first_missing`. `before_ms` and `after_ms` are the arrival times of
    the messages on either side of the gap.
    """
    return find_offset_gaps(read_table(spark, tables, "topic_messages"))


def topic_load_forecast(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Forecast each partition's message volume for the next 24 hours.

    One row per `topic_partition` and `hour_start_ms`, for capacity planning. The `forecast` comes from a
    persisted least-squares model with trend and daily seasonality.
    """
    model = LoadForecast(spark, resolve_output_folder(spark, output) / "coefficients")
    model.train(read_table(spark, tables, "topic_messages"))
    return model.predict()
