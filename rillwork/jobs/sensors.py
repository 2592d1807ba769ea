"""Streaming jobs over sensor readings: latest state, inactivity alerts and windowed aggregations."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillwork.functions.numbers import integer_divide, zero_if_null
from rillwork.functions.times import (
    HOUR_MS,
    MINUTE_MS,
    has_elapsed,
    is_ingestion_time_column,
)
from rillwork.operators.aggregates import EXACT_SUM_TYPE, Aggregate
from rillwork.operators.lateness import DEFAULT_WINDOWS, EventWindows
from rillwork.operators.parsing import is_ok, parse_feed, parse_readings
from rillwork.operators.readings import (
    DEFAULT_SESSION_CONFIG,
    MESSAGE_ORDER,
    SessionConfig,
    readings,
)
from rillwork.operators.sessions import SessionWindows
from rillwork.operators.windows import with_window
from rillwork.paths import PathLike
from rillwork.scratch import materialize, materialize_with_metrics
from rillwork.sinks.tables import SnapshotTable
from rillwork.streaming.clock import CLOCK_MS, END_OF_TIME_MS
from rillwork.streaming.deliveries import MicroBatch, BatchMaterializer
from rillwork.streaming.job import StreamJob
from rillwork.streaming.sessions import close_sessions
from rillwork.streaming.windows import SESSION_SETTINGS, sessions, with_watermark

DEFAULT_SILENCE_MS = 6 * HOUR_MS
DEFAULT_JOIN_WINDOW_MS = 10 * MINUTE_MS


class LatestStateJob(StreamJob):
    """Upserts each user's latest reading by event time into `users`. Late messages never overwrite newer readings."""

    def __init__(self, messages: DataFrame, folder: PathLike):
        super().__init__(messages.sparkSession, folder)
        self.users = self.upsert_table(
            "users",
            "user_id bigint, location string, intensity bigint, reading_ms bigint, reading_count bigint",
            ["user_id"],
        )
        reading_ms = F.unix_millis(F.coalesce("sent_at", "arrived_at")).alias(
            "reading_ms"
        )
        latest = F.max(
            F.struct(
                reading_ms, "topic_partition", "topic_offset", "location", "intensity"
            )
        )
        users = (
            readings(messages)
            .groupBy("user_id")
            .agg(latest.alias("latest"), F.count("*").alias("reading_count"))
        )
        self.route_updates(
            users.select("user_id", "latest.*", "reading_count"), self.users
        )


class SilenceAlertJob(StreamJob):
    """Appends to `alerts` when stream time is more than `silence_ms` past a user's last reading.

    Inactivity is modelled as the end of a session with that gap, so each inactive period raises exactly one alert.
    Every message advances stream time, even a malformed one. End of input does not, as it is no evidence of inactivity.

    With `wall_clock`, which is implied for broker sources, the job uses wall-clock time instead. A user is then only
    considered inactive after a micro-batch with no readings from them, so consumer lag causes no false alerts.
    """

    def __init__(
        self,
        messages: DataFrame,
        folder: PathLike,
        *,
        silence_ms: int = DEFAULT_SILENCE_MS,
        wall_clock: bool = False,
    ):
        wall_clock = wall_clock or is_ingestion_time_column(messages, "arrived_at")
        super().__init__(
            messages.sparkSession, folder, wall_clock=wall_clock, silence_ms=silence_ms
        )
        self._silence_ms = silence_ms
        self.alerts = self.append_table(
            "alerts", "user_id bigint, last_seen_ms bigint, alert_ms bigint"
        )
        if wall_clock:
            self._follow_real_clock(messages)
        else:
            self._follow_recorded_clock(messages)

    def _follow_recorded_clock(self, messages: DataFrame) -> None:
        timestamped = self.clock.attach(
            parse_readings(messages), F.unix_millis("arrived_at"), counts=is_ok()
        )
        timestamped = timestamped.where(F.col(CLOCK_MS) != END_OF_TIME_MS)
        # A reading exactly at the deadline is still on time, so delay the watermark by 1 ms.
        closed_sessions = sessions(
            with_watermark(timestamped, delay_ms=1),
            ["user_id"],
            self._silence_ms,
            Aggregate(),
        )
        self.route_closed(
            _sessions_to_alerts(closed_sessions), self.alerts, settings=SESSION_SETTINGS
        )

    def _follow_real_clock(self, messages: DataFrame) -> None:
        session_windows = SessionWindows(["user_id"], self._silence_ms)
        active_users = self.state_table(
            "active_users", "user_id bigint, start_ms bigint, last_ms bigint"
        )

        def process_batch(batch: MicroBatch) -> None:
            if not batch.is_last:
                events = batch.rows.withColumnRenamed(CLOCK_MS, "arrived_ms")
                closed_sessions = close_sessions(
                    session_windows, events, batch, active_users, wall_clock=True
                )
                self.alerts.append(_sessions_to_alerts(closed_sessions), batch.number)

        user_activity = readings(messages).select("user_id", "arrived_at")
        self.route_in_order(
            "alerts", user_activity, "arrived_at", process_batch, BatchMaterializer()
        )


def _sessions_to_alerts(sessions_df: DataFrame) -> DataFrame:
    return sessions_df.select(
        "user_id",
        F.col("last_ms").alias("last_seen_ms"),
        F.col("end_ms").alias("alert_ms"),
    )


class PartitionWatermarkJob(StreamJob):
    """Appends the count and sum of readings per location and event-time window to `windows`.

    `partitions` gives the topic's partitions as a list or a single-column DataFrame. A window closes once every
    partition has delivered a message sent after it, so a lagging partition loses no data, but an idle one keeps
    all windows open. The watermark advances per message, regardless of micro-batch boundaries.
    Partitions can be added on restart. A message from a partition that was never configured fails the job.
    """

    def __init__(
        self,
        messages: DataFrame,
        folder: PathLike,
        *,
        partitions: Sequence[int] | DataFrame,
        windows: EventWindows = DEFAULT_WINDOWS,
    ):
        super().__init__(messages.sparkSession, folder, **asdict(windows))
        if not isinstance(partitions, DataFrame):
            partitions = self.spark.range(1, numPartitions=1).select(
                F.explode(F.lit(list(partitions)))
            )
        self._partitions = partitions.toDF("topic_partition")
        self._definition = windows
        schema = "location string, window_start_ms bigint, reading_count bigint, intensity_sum"
        self.windows = self.append_table("windows", f"{schema} bigint")
        self.open_windows = self.state_table(
            "open_windows", f"{schema} {EXACT_SUM_TYPE}"
        )
        self.progress = SnapshotTable(
            self.spark,
            self.folder / "state" / "progress",
            "topic_partition bigint, event_ms bigint",
        )
        event_ms = F.unix_millis("sent_at").alias("event_ms")
        events = parse_readings(messages).select(
            *MESSAGE_ORDER, event_ms, "location", "intensity"
        )
        timestamped = events.dropna(subset="event_ms")
        self.route_in_order(
            "windows",
            timestamped,
            "arrived_at",
            self._advance,
            BatchMaterializer(MESSAGE_ORDER[1:]),
        )

    def _advance(self, batch: MicroBatch) -> None:
        prev_progress = self.progress.read(before=batch.number).unionByName(
            self._partitions, allowMissingColumns=True
        )
        slowest_ms = self._save_progress(prev_progress, batch)
        on_time = self._definition.on_time_for_slowest(
            batch.rows, MESSAGE_ORDER, "topic_partition", prev_progress
        )
        new_rows = on_time.dropna(subset="intensity").select(
            "location", "window_start_ms", F.lit(1), "intensity"
        )
        sums = (
            self.open_windows.read(before=batch.number)
            .union(new_rows)
            .groupBy("location", "window_start_ms")
            .agg(
                F.sum("reading_count").alias("reading_count"),
                F.sum("intensity_sum").alias("intensity_sum"),
            )
        )
        is_closed = self._definition.is_closed(F.lit(slowest_ms))
        self.windows.append(
            batch.close(sums, self.open_windows, lambda _: is_closed), batch.number
        )

    def _save_progress(self, prev_progress: DataFrame, batch: MicroBatch) -> int | None:
        """Save each partition's maximum event time. Return their minimum, or None if any partition has no events."""
        combined = batch.rows.unionByName(
            prev_progress.withColumn("is_named", F.lit(True)), allowMissingColumns=True
        )
        progress, metrics = materialize_with_metrics(
            combined.groupBy("topic_partition").agg(
                *(F.max(name).alias(name) for name in ("event_ms", "is_named"))
            ),
            "progress",
            slowest_ms=F.min("event_ms"),
            silent=F.count_if(F.isnull("event_ms")),
            unnamed=F.min(F.when(F.isnull("is_named"), F.col("topic_partition"))),
        )
        if metrics["unnamed"] is not None:
            raise ValueError(
                f"partition {metrics['unnamed']} is not among those that the job was given"
            )
        self.progress.replace(progress, batch.number)
        return None if metrics["silent"] else metrics["slowest_ms"]


class SensorFeedJoinJob(StreamJob):
    """Joins each location's strong readings to the feed totals by window and appends the result to `windows`.

    Both streams share one aggregation, which advances with the slower stream. Both sides of a window
    therefore close in the same micro-batch and can be joined without buffering rows.
    `clock` tracks the messages and `feed_clock` tracks the feed; each can be ended independently.
    """

    def __init__(
        self,
        messages: DataFrame,
        lines: DataFrame,
        folder: PathLike,
        *,
        window_ms: int = DEFAULT_JOIN_WINDOW_MS,
        rules: SessionConfig = DEFAULT_SESSION_CONFIG,
    ):
        super().__init__(messages.sparkSession, folder, window_ms=window_ms)
        self._window_ms, self._rules = window_ms, rules
        self.feed_clock = self.extra_clock("feed")
        self.windows = self.append_table(
            "windows",
            "location string, window_start_ms bigint, reading_count bigint, average_intensity bigint, "
            "feed_count bigint, feed_total bigint",
        )
        self.open_windows = self.state_table(
            "open_windows",
            f"location string, window_start_ms bigint, value_count bigint, total {EXACT_SUM_TYPE}",
        )
        inputs = {
            self.clock: messages.select("arrived_at", "payload"),
            self.feed_clock: lines.select("arrived_at", "line_text"),
        }
        self.route_together("windows", inputs, "arrived_at", self._advance)

    def _advance(self, batch: MicroBatch) -> None:
        closed = batch.close(
            self._sums(batch),
            self.open_windows,
            lambda sums: has_elapsed(
                F.lit(batch.clock_ms), sums["window_start_ms"], self._window_ms
            ),
        )
        closed = materialize(closed, "closed-windows")
        feed = (
            closed.where(F.isnull("location"))
            .drop("location")
            .toDF("window_start_ms", "feed_count", "feed_total")
        )
        joined = closed.where(F.isnotnull("location")).join(
            feed, "window_start_ms", "left"
        )
        output_columns = {
            "reading_count": F.col("value_count"),
            "average_intensity": integer_divide("total", "value_count"),
            "feed_count": zero_if_null("feed_count"),
            "feed_total": zero_if_null("feed_total"),
        }
        self.windows.append(joined.withColumns(output_columns), batch.number)

    def _sums(self, batch: MicroBatch) -> DataFrame:
        """Aggregate both streams for all unpublished windows. Only feed rows have a null location."""
        parsed = parse_feed(parse_readings(batch.rows).drop("status"))
        value = F.coalesce(
            F.when(self._rules.is_strong(), F.col("intensity")), "value_number"
        )
        new_rows = with_window(
            parsed.where(value.isNotNull()), "arrived_at", self._window_ms
        ).select(
            "location",
            "window_start_ms",
            F.lit(1).alias("value_count"),
            value.alias("total"),
        )
        return (
            new_rows.unionByName(self.open_windows.read(before=batch.number))
            .groupBy("location", "window_start_ms")
            .agg(
                F.sum("value_count").alias("value_count"), F.sum("total").alias("total")
            )
        )
