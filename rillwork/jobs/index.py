"""Jobs that write raw messages and session summaries from a topic to the search index."""

from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.functions.numbers import zero_if_null
from rillwork.functions.times import is_ingestion_time_column
from rillwork.jobs.quarantine import MESSAGE_TRACE_COLUMNS, Quarantine
from rillwork.operators.basics import fingerprint
from rillwork.operators.offsets import (
    BITMAP_SCHEMA,
    merge_bitmaps,
    encode_offset_bitmap,
    filter_unseen_offsets,
)
from rillwork.operators.parsing import OK, parse_readings
from rillwork.operators.readings import (
    DEFAULT_SESSION_CONFIG,
    SESSION_SCHEMA,
    SessionConfig,
    session_summary,
    strong_readings,
)
from rillwork.paths import PathLike
from rillwork.schemas import INDEX_SCHEMA
from rillwork.scratch import materialize
from rillwork.sinks.index import (
    DEFAULT_INDEX_NAME,
    Index,
    build_bulk_requests,
    document_source,
    documents,
)
from rillwork.sinks.tables import LINE_SCHEMA, SnapshotTable, publish_snapshot
from rillwork.sources.topics import Subscription
from rillwork.streaming.deliveries import MicroBatch
from rillwork.streaming.job import StreamJob
from rillwork.streaming.sessions import close_sessions

RAW_COLUMNS = (*MESSAGE_TRACE_COLUMNS, "arrived_at")


class IndexJob(StreamJob):
    """Base class for streaming jobs that read a topic and write to `index`."""

    def __init__(
        self,
        messages: DataFrame,
        folder: PathLike,
        index: Index,
        *,
        wall_clock: bool = False,
        **settings: int,
    ):
        super().__init__(
            messages.sparkSession, folder, wall_clock=wall_clock, **settings
        )
        self.index = index
        self._write = index.writer(self.job_id)

    @classmethod
    def subscribe(
        cls,
        spark: SparkSession,
        subscription: Subscription,
        root: PathLike,
        index: Index,
        **options: Any,
    ) -> Self:
        """Create the job for a consumer group, using that group's folder under `root`."""
        return cls(
            subscription.open(spark, root),
            subscription.folder(spark, root),
            index,
            **options,
        )


class TopicToIndexJob(IndexJob):
    """Upserts each raw message using its payload as the document ID. Null payloads are quarantined."""

    def __init__(self, messages: DataFrame, folder: PathLike, index: Index):
        super().__init__(messages, folder, index)
        status = F.when(F.isnull("payload"), "null_payload").otherwise(OK)
        validated = messages.select(*RAW_COLUMNS, status.alias("status"))
        self.quarantine = Quarantine(self, validated, MESSAGE_TRACE_COLUMNS)
        self.route("messages", validated, self._index)

    def _index(self, batch_df: DataFrame, batch_id: int) -> None:
        self._write(
            documents(
                self.quarantine.screen(batch_df, batch_id), "payload", "arrived_at"
            ),
            batch_id,
        )


class SessionsToIndexJob(IndexJob):
    """Sessionizes messages by arrival time and upserts a summary of each closed, reportable session.

    Every message is also copied to `raw`. If `strict`, a malformed message fails the job instead
    of being quarantined. Only open sessions are kept in state, so a backlog of any size is
    processed as a plain aggregation.

    With `wall_clock` (implied by a broker source), sessions use processing time instead. They close after the
    gap even if the topic is idle, but never while messages keep arriving for their key, regardless of consumer
    lag. Because such a run is not reproducible, every closed session is also logged in `sessions`.
    """

    def __init__(
        self,
        messages: DataFrame,
        folder: PathLike,
        index: Index,
        *,
        rules: SessionConfig = DEFAULT_SESSION_CONFIG,
        strict: bool = False,
        wall_clock: bool = False,
    ):
        wall_clock = wall_clock or is_ingestion_time_column(messages, "arrived_at")
        super().__init__(
            messages, folder, index, wall_clock=wall_clock, gap_ms=rules.gap_ms
        )
        self._rules = rules
        raw = messages.select(*RAW_COLUMNS)
        self.raw = self.append_table("raw", raw.schema)
        self.quarantine = Quarantine(self, raw, MESSAGE_TRACE_COLUMNS, strict)
        self.open_sessions = self.state_table("open_sessions", SESSION_SCHEMA)
        self.sessions = self.append_table(
            "sessions", f"{SESSION_SCHEMA}, end_ms bigint, average_intensity bigint"
        )
        self.route_in_order("sessions", raw, "arrived_at", self._advance)

    def _advance(self, batch: MicroBatch) -> None:
        batch_id = batch.number
        messages = (
            batch.rows if batch.is_idle else self._copy_and_screen(batch.rows, batch_id)
        )
        readings = strong_readings(messages, self._rules)
        closed_sessions = close_sessions(
            self._rules.sessions(), readings, batch, self.open_sessions, self.clock.wall
        )
        if self.clock.wall:
            closed_sessions = self.sessions.append(closed_sessions, batch_id)
        if not self.clock.wall or batch_id in self.sessions.commits:
            self._index(closed_sessions, batch_id)

    def _copy_and_screen(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        stored = self.raw.append(batch_df, batch_id)
        self.quarantine.screen(parse_readings(stored), batch_id)
        return stored

    def _index(self, closed_sessions: DataFrame, batch_id: int) -> None:
        reportable = closed_sessions.where(self._rules.is_reported())
        self._write(
            documents(reportable, session_summary(), F.timestamp_millis("end_ms")),
            batch_id,
        )


class SharedIndexJob(IndexJob):
    """Runs the raw-message writer and the session writer together, sharing one topic and one index."""

    def __init__(
        self,
        messages: DataFrame,
        folder: PathLike,
        index: Index,
        *,
        rules: SessionConfig = DEFAULT_SESSION_CONFIG,
        wall_clock: bool = False,
    ):
        self.message_writer = TopicToIndexJob(messages, f"{folder}/messages", index)
        self.session_writer = SessionsToIndexJob(
            messages, f"{folder}/sessions", index, rules=rules, wall_clock=wall_clock
        )
        super().__init__(
            messages, folder, index, wall_clock=self.session_writer.clock.wall
        )
        self.include(self.message_writer)
        self.include(self.session_writer)


def merge_backlog(
    initial_docs: DataFrame, messages: DataFrame, folder: PathLike
) -> DataFrame:
    """Merge `messages` into the table `folder`/index and return the documents created or updated.

    The first merge starts from `initial_docs`. Previously merged offsets are skipped, so a growing topic
    can be merged incrementally. Merging an identical backlog again is idempotent and returns the same changes.
    The index is replaced atomically.
    """
    spark = messages.sparkSession
    index = SnapshotTable(spark, f"{folder}/index", INDEX_SCHEMA)
    backlog_id = fingerprint(messages.select(*RAW_COLUMNS))
    change_log = SnapshotTable(spark, f"{folder}/changes/{backlog_id}")
    merged_backlog_ids = index.note().get("backlogs", [])
    if backlog_id in merged_backlog_ids:
        return change_log.read()

    offsets = encode_offset_bitmap(messages)
    if merged_backlog_ids:
        seen_offsets = SnapshotTable(
            spark, f"{folder}/offsets/{merged_backlog_ids[-1]}", BITMAP_SCHEMA
        ).read()
        messages = filter_unseen_offsets(messages, seen_offsets)
        offsets = offsets.union(seen_offsets)
    publish_snapshot(merge_bitmaps(offsets), f"{folder}/offsets/{backlog_id}")

    current_docs = index.read() if index.exists() else initial_docs
    old_docs = current_docs.select("doc_id", "doc_source.data", "doc_version").toDF(
        "doc_id", "old_data", "old_version"
    )
    upserts = documents(messages, "payload", "arrived_at").join(
        old_docs, "doc_id", "left"
    )
    changes = change_log.replace(
        upserts.select(
            "doc_id",
            F.when(F.isnull("old_version"), "created")
            .otherwise("updated")
            .alias("outcome"),
            "old_data",
            "old_version",
            (zero_if_null("old_version") + F.col("doc_version")).alias("new_version"),
            F.unix_millis("indexed_at").alias("indexed_ms"),
        )
    )
    changed_docs = changes.select(
        "doc_id",
        document_source("doc_id"),
        "new_version",
        F.timestamp_millis("indexed_ms"),
    )
    unchanged_docs = current_docs.join(changes, "doc_id", "left_anti")
    index.replace(
        unchanged_docs.unionByName(changed_docs.toDF(*index.schema.names)),
        backlogs=[*merged_backlog_ids, backlog_id],
    )
    return changes


def export_bulk_requests(
    messages: DataFrame, folder: PathLike, index_name: str = DEFAULT_INDEX_NAME
) -> DataFrame:
    """Write a bulk request per distinct message to the text table `folder`/requests, and return the requests."""
    payloads = materialize(
        messages.select("payload").dropna().distinct(), "distinct-messages"
    )
    requests = build_bulk_requests(payloads, "payload", index_name)
    # Keep each request's action and source lines in one row so they stay adjacent in the output.
    lines = requests.select(
        F.concat_ws("\n", "action_line", "source_line").alias("value")
    )
    SnapshotTable(
        messages.sparkSession, f"{folder}/requests", LINE_SCHEMA, "text"
    ).replace_if_changed(lines)
    return requests
