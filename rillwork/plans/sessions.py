"""Plans for sensor sessions.

A *session* is a sequence of one user's strong readings at one location with no gap longer than five
seconds. It is *reported* (summarised in the index) if it has at least two readings.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.jobs.sessions import (
    EPOCH,
    EventTimeSessionsJob,
    SessionAggregateJob,
    SessionTable,
    backfill_sessions,
)
from rillwork.models.clusters import SessionClusters, session_points
from rillwork.models.holdout import get_latest_day_start_ms
from rillwork.models.repeats import FEATURES, RepeatClassifier, session_examples
from rillwork.operators.readings import (
    DEFAULT_SESSION_CONFIG,
    SESSION_KEYS,
    sessionize_readings,
)
from rillwork.reports.sessions import (
    daily_activity,
    find_index_collisions,
    intensity_profile,
    intensity_range,
    label_readings,
    find_open_sessions_at_stops,
    parameter_sweep,
    stage_funnel,
)
from rillwork.scratch import resolve_output_folder
from rillwork.sources.replay import write_period_partitions
from rillwork.sources.tables import read_table, stream_table


def sensor_session_backfill(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Backfill the full session table from the stored topic.

    One row per `user_id`, `location` and `start_ms`. Unlike the index, the table stores session boundaries and
    includes sessions that are not `reported`.
    """
    return backfill_sessions(
        read_table(spark, tables, "topic_messages"),
        resolve_output_folder(spark, output),
    )


def session_daily_merge(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load the session table in daily increments and aggregate it by day and location.

    One row per `start_day` and `location` with reported sessions. A session that spans midnight is
    merged by the next load, so the result matches a full backfill.
    """
    messages = read_table(spark, tables, "topic_messages").select(
        "arrived_at", "payload"
    )
    session_table = SessionTable(
        spark, resolve_output_folder(spark, output) / "sessions"
    )
    for start_ms, partition_folder in write_period_partitions(
        messages, "arrived_at"
    ).items():
        day = EPOCH + datetime.timedelta(milliseconds=start_ms)
        session_table.load_day(
            spark.read.schema(messages.schema).parquet(str(partition_folder)), day
        )
    return daily_activity(session_table.read())


def sensor_event_time_sessions(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Sessionize readings by event time, with no limit on lateness.

    One row per reported session. A late reading may extend a published session or merge two sessions;
    the superseded sessions are deleted.
    """
    job = EventTimeSessionsJob(
        stream_table(spark, tables, "topic_messages"),
        resolve_output_folder(spark, output),
    )
    sessions = job.catch_up().sessions.read()
    return sessions.select(
        *SESSION_KEYS, "start_ms", "end_ms", "reading_count", "average_intensity"
    )


def sessions_open_at_stop(spark: SparkSession, tables: str) -> DataFrame:
    """Find the sessions that would still be open if the job stopped at each midnight.

    One row per `stop_ms` and session, with the partial count and sum that would be lost if the
    job's state were not persisted.
    """
    return find_open_sessions_at_stops(read_table(spark, tables, "topic_messages"))


def session_custom_aggregate(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each session's min, max, first and last intensity with a custom mergeable aggregate.

    One row per session with multiple readings. Demonstrates replacing the average with a custom `Aggregate`.
    """
    messages = read_table(spark, tables, "topic_messages")
    sessions = sessionize_readings(
        messages,
        aggregate=intensity_range(),
        having=F.col("reading_count") > 1,
        shuffle_once=True,
    )
    intensity_columns = [
        "min_intensity",
        "max_intensity",
        "first_intensity",
        "last_intensity",
    ]
    return sessions.select(
        *SESSION_KEYS, "start_ms", "reading_count", *intensity_columns
    )


def session_aggregate_stream(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Emit the mean, standard deviation and peak of each reported session's intensity when the session closes.

    One row per `user_id`, `location` and `start_ms`. Uses a custom aggregate whose partial results persist across
    restarts. `stddev_intensity` is the population standard deviation, and `peak_ms` is when the peak first occurred.
    """
    job = SessionAggregateJob(
        stream_table(spark, tables, "topic_messages").select("arrived_at", "payload"),
        resolve_output_folder(spark, output),
        aggregate=intensity_profile(),
        having=DEFAULT_SESSION_CONFIG.is_reported(),
    )
    profile_columns = [
        "reading_count",
        "mean_intensity",
        "stddev_intensity",
        "peak_intensity",
        "peak_ms",
    ]
    return (
        job.finish(one_delivery=True)
        .sessions.read()
        .select(*SESSION_KEYS, "start_ms", *profile_columns)
    )


def sensor_session_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Label each strong reading with its session and the session's running average.

    One row per session and `reading_no`. Includes the message's partition and offset so that a summary in
    the index can be traced back to the topic.
    """
    return label_readings(read_table(spark, tables, "topic_messages"))


def session_parameter_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Compare sessionization results across intensity thresholds and session gaps.

    One row per candidate `threshold` and `gap_ms`, for evaluating a configuration before deploying it.
    """
    return parameter_sweep(read_table(spark, tables, "topic_messages"))


def sensor_stage_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Count the records output by each stage of the sensor job, per day.

    One row per `arrival_day`, from messages `received` to `new_documents`. A drop between two stages
    shows where data is being lost.
    """
    return stage_funnel(read_table(spark, tables, "topic_messages"))


def session_index_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Find distinct sessions that overwrite each other in the index.

    One row per `doc_id` shared by multiple sessions; IDs collide because summaries have no timestamp.
    `hidden_readings` counts the readings a consumer would miss by ignoring document versions.
    """
    return find_index_collisions(read_table(spark, tables, "topic_messages"))


def session_clusters(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit up to four clusters and assign each reported session to one.

    One row per session, with its `cluster_no` and the cluster's centroid: log session size
    (`centre_x`) and log mean intensity (`centre_y`).
    """
    messages = read_table(spark, tables, "topic_messages")
    points = session_points(
        sessionize_readings(messages, having=DEFAULT_SESSION_CONFIG.is_reported())
    )
    model = SessionClusters(spark, resolve_output_folder(spark, output) / "centres")
    model.train(points)
    return model.assign(points).drop("x", "y")


def session_repeat_classifier(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train on earlier days and predict the probability of a second reading for the latest day's sessions.

    One row per session, with the predicted `probability` and the actual label `repeated`. Gives an early
    indication of which sessions are likely to be indexed.
    """
    messages = read_table(spark, tables, "topic_messages")
    examples = session_examples(messages)
    is_train = F.col("start_ms") < get_latest_day_start_ms(messages)
    model = RepeatClassifier(
        spark, resolve_output_folder(spark, output) / "coefficients"
    )
    model.train(examples.where(is_train))
    return model.score(examples.where(~is_train)).drop(*FEATURES)
