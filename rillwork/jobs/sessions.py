"""Jobs that maintain a sensor sessions table: full backfill, daily loads, late-data updates and streaming."""

import datetime
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.functions.times import DAY_MS, is_ingestion_time_column
from rillwork.jobs.quarantine import MESSAGE_TRACE_COLUMNS, Quarantine
from rillwork.operators.aggregates import Aggregate, alias_columns
from rillwork.operators.parsing import is_ok, parse_readings
from rillwork.operators.readings import (
    DEFAULT_SESSION_CONFIG,
    SESSION_KEYS,
    SESSION_SCHEMA,
    SessionConfig,
    intensity_average,
    sessionize_readings,
    strong_readings,
)
from rillwork.paths import PathLike
from rillwork.scratch import materialize_with_metrics
from rillwork.sinks.commits import record_or_validate_settings
from rillwork.sinks.tables import SnapshotTable, UpsertTable
from rillwork.streaming.deliveries import MicroBatch
from rillwork.streaming.job import StreamJob
from rillwork.streaming.sessions import close_sessions

EPOCH = datetime.date(1970, 1, 1)


def backfill_sessions(
    messages: DataFrame, folder: PathLike, rules: SessionConfig = DEFAULT_SESSION_CONFIG
) -> DataFrame:
    """Overwrite `folder`/sessions with all sessions in a stored topic, including single-reading sessions."""
    sessions = sessionize_readings(messages, rules).select(
        *SESSION_KEYS,
        "start_ms",
        "end_ms",
        "reading_count",
        "average_intensity",
        rules.is_reported().alias("reported"),
    )
    return SnapshotTable(
        messages.sparkSession, f"{folder}/sessions"
    ).replace_if_changed(sessions)


class SessionTable:
    """A table of sessions that new readings can extend or merge. Results do not depend on load order or batching."""

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        rules: SessionConfig = DEFAULT_SESSION_CONFIG,
    ):
        self.rules = rules
        self._table = UpsertTable(
            spark, path, SESSION_SCHEMA, [*SESSION_KEYS, "start_ms"]
        )
        average = intensity_average()
        change_tracking_agg = Aggregate(
            summarise={**average.summarise, "is_new": F.lit(True)},
            merge={**average.merge, "is_new": F.bool_or("is_new")},
            finish=average.finish,
        )
        self._definition = rules.sessions(change_tracking_agg)

    def read(self) -> DataFrame:
        """Return the sessions that meet the reporting threshold. Smaller ones stay stored, as they may still grow."""
        return self._definition.finish(
            self._table.read().where(self.rules.is_reported())
        )

    def load_day(self, messages: DataFrame, day: datetime.date) -> None:
        """Atomically load the messages that arrived on `day` (UTC), skipping days that are already loaded.

        Days can be loaded in any order. Only stored sessions within the session gap of that day are read.
        """
        loaded_days = self._table.note().get("days", [])
        if day.isoformat() in loaded_days:
            return
        start_ms = (day - EPOCH).days * DAY_MS
        start, end = (
            F.timestamp_millis(F.lit(bound)) for bound in (start_ms, start_ms + DAY_MS)
        )
        day_messages = messages.where(
            (F.col("arrived_at") >= start) & (F.col("arrived_at") < end)
        )
        partials = self._definition.pieces(
            strong_readings(day_messages, self.rules), "arrived_ms"
        )
        in_range = self._touches(start_ms, start_ms + DAY_MS)
        self._absorb(
            partials,
            None,
            lambda stored: stored.where(in_range),
            days=[*loaded_days, day.isoformat()],
        )

    def add(self, strong_df: DataFrame, time_ms_col: str, batch_id: int) -> None:
        """Merge a micro-batch of strong readings into the table, with no limit on lateness."""
        partials, bounds = materialize_with_metrics(
            self._definition.pieces(strong_df, time_ms_col),
            "pieces",
            first_ms=F.min("start_ms"),
            last_ms=F.max("last_ms"),
        )
        if bounds["first_ms"] is None:
            return
        keys = partials.select(*SESSION_KEYS).distinct()
        in_range = self._touches(**bounds)
        self._absorb(
            partials,
            batch_id,
            lambda stored: stored.where(in_range).join(keys, keys.columns, "left_semi"),
        )

    def _touches(self, first_ms: int, last_ms: int) -> Column:
        """Return a predicate for sessions within the session gap of the time range.

        Sessions only grow, so if a stored version matches, all later versions match too.
        """
        return (F.col("last_ms") >= first_ms - self.rules.gap_ms) & (
            F.col("start_ms") <= last_ms + self.rules.gap_ms
        )

    def _absorb(
        self,
        partials: DataFrame,
        batch_id: int | None,
        read_filter: Callable[[DataFrame], DataFrame],
        **metadata: Any,
    ) -> None:
        record_or_validate_settings(self._table.commits.path, gap_ms=self.rules.gap_ms)
        stored = self._table.read(before=batch_id, narrow=read_filter).withColumn(
            "is_new", F.lit(False)
        )
        # A stored session whose start moved earlier yields two rows: one to merge, and one to delete its old key.
        start_changed = ~F.col("is_new") & (F.col("start_ms") != F.col("session_ms"))
        starts = F.when(start_changed, F.array("session_ms", "start_ms")).otherwise(
            F.array("session_ms")
        )
        sessions = (
            self._definition.label(partials.unionByName(stored))
            .withColumn("start_ms", F.explode(starts))
            .groupBy(*SESSION_KEYS, "start_ms", "session_ms")
            .agg(
                F.max("last_ms").alias("last_ms"),
                *alias_columns(self._definition.aggregate.merge),
            )
        )
        is_superseded = F.col("start_ms") != F.col("session_ms")
        self._table.upsert(
            sessions.where(F.col("is_new") | is_superseded),
            batch_id,
            removed=is_superseded,
            **metadata,
        )


class EventTimeSessionsJob(StreamJob):
    """Maintains `sessions` by event time. Arbitrarily late readings can extend or merge published sessions.

    Readings without `sent_at` are quarantined, along with malformed messages.
    """

    def __init__(
        self,
        messages: DataFrame,
        folder: PathLike,
        *,
        rules: SessionConfig = DEFAULT_SESSION_CONFIG,
    ):
        super().__init__(messages.sparkSession, folder)
        self.sessions = SessionTable(self.spark, self.folder / "sessions", rules)
        status = F.when(is_ok() & F.isnull("sent_ms"), "no_sent_at").otherwise(
            F.col("status")
        )
        timestamped = messages.select(
            *MESSAGE_TRACE_COLUMNS, F.unix_millis("sent_at").alias("sent_ms")
        )
        parsed = parse_readings(timestamped).withColumn("status", status)
        self.quarantine = Quarantine(self, parsed, MESSAGE_TRACE_COLUMNS)
        self.route("sessions", parsed, self._revise)

    def _revise(self, batch_df: DataFrame, batch_id: int) -> None:
        strong_df = self.quarantine.screen(batch_df, batch_id).where(
            self.sessions.rules.is_strong()
        )
        self.sessions.add(strong_df, "sent_ms", batch_id)


class SessionAggregateJob(StreamJob):
    """Appends closed sessions to `sessions`, aggregated with `aggregate` and filtered by `having`.

    The aggregate receives the strong readings with all their columns plus `arrived_ms`. State holds only the partial
    aggregates of open sessions. Malformed messages are skipped but still advance stream time.
    With `wall_clock`, which is implied for broker sources, sessions use wall-clock time.
    """

    def __init__(
        self,
        messages: DataFrame,
        folder: PathLike,
        *,
        aggregate: Aggregate,
        having: Column | None = None,
        rules: SessionConfig = DEFAULT_SESSION_CONFIG,
        wall_clock: bool = False,
    ):
        wall_clock = wall_clock or is_ingestion_time_column(messages, "arrived_at")
        super().__init__(
            messages.sparkSession, folder, wall_clock=wall_clock, gap_ms=rules.gap_ms
        )
        self._rules = rules
        self._definition = rules.sessions(aggregate)
        self._having = F.lit(True) if having is None else having
        merged = self._definition.merge_all(
            self._definition.pieces(strong_readings(messages, rules), "arrived_ms")
        )
        self.open_sessions = self.state_table(
            "open_sessions", merged.schema.toNullable().toDDL()
        )
        self.sessions = self.append_table(
            "sessions", self._definition.finish(merged).schema
        )
        self.route_in_order("sessions", messages, "arrived_at", self._advance)

    def _advance(self, batch: MicroBatch) -> None:
        strong_df = strong_readings(batch.rows, self._rules)
        closed_sessions = close_sessions(
            self._definition, strong_df, batch, self.open_sessions, self.clock.wall
        )
        self.sessions.append(closed_sessions.where(self._having), batch.number)
