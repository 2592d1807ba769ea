"""Plans for individual sensor readings.

A *reading* is a well-formed `user,location,intensity` message. It is *strong* if its intensity is above 5.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.jobs.quarantine import load_readings
from rillwork.jobs.sensors import (
    LatestStateJob,
    PartitionWatermarkJob,
    SensorFeedJoinJob,
    SilenceAlertJob,
)
from rillwork.models.anomaly import STAT_COLUMNS, IntensityModel
from rillwork.models.holdout import split_by_latest_day
from rillwork.models.summaries import DistinctUsersSketch
from rillwork.operators.readings import MESSAGE_ORDER, readings, stronger_reading
from rillwork.reports.sessions import intensity_quantiles
from rillwork.reports.topic import strict_stops
from rillwork.scratch import materialize, resolve_output_folder
from rillwork.sources.tables import read_table, stream_table
from rillwork.streaming.rules import EventTimeReduceJob


def sensor_parse_quarantine(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Parse messages into typed readings and quarantine malformed ones with a rejection reason.

    One row per delivery, read back from the `accepted` and `quarantine` outputs. `status` is `ok`,
    `null_payload`, `too_few_fields`, `bad_user` or `bad_intensity`.
    """
    load_result = load_readings(
        read_table(spark, tables, "topic_messages"),
        resolve_output_folder(spark, output),
    )
    return load_result.all_rows.select(
        "topic_partition", "topic_offset", "status", "user_id", "location", "intensity"
    )


def sensor_strict_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Report where `load_readings` with `strict=True` would fail in each partition.

    One row per `topic_partition`, with its first malformed message, if any, and the number of rows it
    would block. Run this before enabling strict mode.
    """
    return strict_stops(read_table(spark, tables, "topic_messages"))


def sensor_latest_state(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the latest location and intensity for each user.

    One row per `user_id`. Readings are ordered by event time, falling back to arrival time when it is missing,
    so a late message cannot overwrite newer state.
    """
    job = LatestStateJob(
        stream_table(spark, tables, "topic_messages"),
        resolve_output_folder(spark, output),
    )
    return job.catch_up().users.read()


def sensor_silence_alerts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Emit an alert whenever a user's device is inactive for six hours.

    One row per `user_id` and `last_seen_ms`. An alert fires as soon as other traffic advances time past the
    timeout, so devices that never send again are also detected.
    """
    job = SilenceAlertJob(
        stream_table(spark, tables, "topic_messages"),
        resolve_output_folder(spark, output),
    )
    return job.catch_up().alerts.read()


def sensor_feed_window_join(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Aggregate strong readings by location and ten-minute window, and join them to the feed's window totals.

    One row per `location` and `window_start_ms` (arrival time), for comparing the two sources. A window is
    emitted once both streams have advanced past its end.
    """
    messages = stream_table(spark, tables, "topic_messages")
    lines = stream_table(spark, tables, "feed_lines")
    return (
        SensorFeedJoinJob(messages, lines, resolve_output_folder(spark, output))
        .finish(one_delivery=True)
        .windows.read()
    )


def topic_partition_watermark_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Aggregate readings by location and five-second event-time window, using the minimum partition watermark.

    One row per `location` and `window_start_ms`. A reading is dropped as late only if every partition has already
    delivered a message with an event time at least one second past the window's end.
    """
    partitions = (
        read_table(spark, tables, "topic_messages").select("topic_partition").distinct()
    )
    messages = stream_table(spark, tables, "topic_messages")
    output_folder = resolve_output_folder(spark, output)
    job = PartitionWatermarkJob(
        messages, output_folder, partitions=materialize(partitions, "partitions")
    )
    return job.finish(one_delivery=True).windows.read()


def event_time_reduce_stream(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Find the strongest reading per five-second event-time window with a custom parser, timestamp and reducer.

    One row per `window_start_ms`; `reading_count` is the number of on-time readings. A single global
    watermark lags the latest event time among the topic's readings by one second.
    """
    sent_ms = F.unix_millis("sent_at").alias("sent_ms")
    job = EventTimeReduceJob(
        stream_table(spark, tables, "topic_messages"),
        resolve_output_folder(spark, output),
        order=MESSAGE_ORDER,
        parse=readings,
        event_ms=sent_ms,
        values=["user_id", "location", "intensity", sent_ms],
        rule=stronger_reading,
        associative=True,
    )
    return (
        job.finish(one_delivery=True)
        .windows.read()
        .withColumnRenamed("value_count", "reading_count")
    )


def approx_distinct_users(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct users per location, for each day and for the overall period `all`.

    One row per `location` and `period`. The persisted daily sketches are mergeable, so any other date
    range can be queried without rescanning the messages.
    """
    sketch = DistinctUsersSketch(
        spark, resolve_output_folder(spark, output) / "user_sketches"
    )
    sketch.build(readings(read_table(spark, tables, "topic_messages")))
    estimates = sketch.by_day().unionByName(sketch.between(), allowMissingColumns=True)
    period = F.coalesce(F.col("day").cast("string"), F.lit("all"))
    return estimates.select(
        "location", period.alias("period"), "reading_count", "users"
    )


def approx_intensity_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate intensity quantiles per location, for tuning the threshold.

    One row per `location`, with exact counts of all readings and strong readings. Each estimate is an intensity
    observed at that location.
    """
    return intensity_quantiles(read_table(spark, tables, "topic_messages"))


def intensity_anomaly_model(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Detect anomalies in the latest day's readings against per-location baselines trained on earlier days.

    One row per reading more than five times `usual_spread` from `usual_intensity`. Both statistics are
    medians, so the model is robust to outliers in the training data.
    """
    train_messages, holdout_messages = split_by_latest_day(
        read_table(spark, tables, "topic_messages")
    )
    model = IntensityModel(spark, resolve_output_folder(spark, output) / "figures")
    model.train(readings(train_messages))
    anomalies = model.anomalies(readings(holdout_messages))
    return anomalies.select(
        "topic_partition", "topic_offset", "location", "intensity", *STAT_COLUMNS
    )
