"""A session summary index that supports repairing and replaying quarantined messages."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.functions.numbers import zero_if_null
from rillwork.operators.basics import compact_for_write
from rillwork.operators.parsing import parse_readings, rejected
from rillwork.operators.readings import (
    DEFAULT_SESSION_CONFIG,
    SESSION_KEYS,
    SESSION_SCHEMA,
    SessionConfig,
    session_summary,
    strong_readings,
)
from rillwork.paths import PathLike, SharedPath
from rillwork.scratch import materialize
from rillwork.sinks.commits import record_or_validate_settings
from rillwork.sinks.index import document_source
from rillwork.sinks.tables import AppendTable, SnapshotTable, UpsertTable

# Attempts to correct a malformed payload. The result may still be malformed.
Repair = Callable[[Column], Column]

QUARANTINE_SCHEMA = "topic_partition bigint, topic_offset bigint, arrived_at timestamp, payload string, status string"
# Padding that producers leave around fields: spaces, carriage returns and byte order marks.
PADDING_CHARS = " \r\N{BYTE ORDER MARK}"


def normalise_fields(payload: Column) -> Column:
    """Repair a payload by replacing semicolon delimiters with commas and trimming padding from each field."""
    return F.array_join(
        F.transform(
            F.split(payload, "[,;]"), lambda field: F.btrim(field, F.lit(PADDING_CHARS))
        ),
        ",",
    )


class RepairableIndex:
    """Manages the `sessions`, `index` and `quarantine` tables for a stored topic, plus a `changes` log of replays.

    Each load or replay reads the table versions from before it started and writes the quarantine last,
    so retrying after a failure completes the same operation.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: PathLike,
        rules: SessionConfig = DEFAULT_SESSION_CONFIG,
    ):
        folder = SharedPath(spark, folder)
        record_or_validate_settings(
            folder,
            threshold=rules.threshold,
            gap_ms=rules.gap_ms,
            least_count=rules.least_count,
        )
        self._rules = rules
        self._definition = rules.sessions()
        self.sessions = UpsertTable(
            spark, folder / "sessions", SESSION_SCHEMA, [*SESSION_KEYS, "start_ms"]
        )
        self.index = UpsertTable(
            spark,
            folder / "index",
            "doc_id string, doc_source struct<data: string>, doc_version bigint",
            ["doc_id"],
        )
        self.quarantine = SnapshotTable(spark, folder / "quarantine", QUARANTINE_SCHEMA)
        self.changes = AppendTable(
            spark,
            folder / "changes",
            "doc_id string, old_version bigint, new_version bigint",
        )
        self._attempts = SnapshotTable(
            spark, folder / "attempts", f"{QUARANTINE_SCHEMA}, repaired string"
        )

    def load(self, messages: DataFrame) -> None:
        """Index sessions built from valid messages and quarantine the rest. No-op after the first successful load."""
        if self.quarantine.exists():
            return
        self.sessions.upsert(self._definition.merge(self._pieces(messages)), 0)
        self._write_documents(
            self._summaries(self.sessions.read().withColumn("change", F.lit(1))),
            "change",
            0,
        )
        self.quarantine.replace(
            compact_for_write(rejected(parse_readings(messages))), 0
        )

    def replay(self, repair: Repair) -> DataFrame:
        """Reprocess the messages that `repair` fixes, at their original arrival times, and remove them from quarantine.

        Returns the documents whose version changed; those that drop to version 0 are deleted. Only sessions
        for the repaired messages' keys are read. Messages that are still malformed stay quarantined unchanged.
        """
        if not self.quarantine.exists():
            raise FileNotFoundError("no topic has been loaded")
        batch_id = self.quarantine.commits.next_number()
        repaired_payload = F.when(F.isnotnull("payload"), repair(F.col("payload")))
        attempts = self._attempts.replace(
            self.quarantine.read().withColumn("repaired", repaired_payload), batch_id
        )

        summaries = self._summaries(
            self._revise_sessions(
                attempts.withColumn("payload", F.col("repaired")), batch_id
            )
        )
        versions = summaries.join(
            self.index.lookup(summaries.select("doc_id"), before=batch_id),
            "doc_id",
            "left",
        )
        old_version = zero_if_null("doc_version")
        updates = versions.withColumns(
            {"old_version": old_version, "new_version": old_version + F.col("change")}
        )
        changes = self.changes.append(updates, batch_id)
        self._write_documents(changes, "new_version", batch_id)

        still_malformed = rejected(
            parse_readings(attempts.withColumnRenamed("status", "reason"), "repaired")
        )
        self.quarantine.replace(still_malformed.withColumn("status", F.col("reason")))
        return changes

    def _revise_sessions(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Merge `messages` into `sessions` and return the added (`change` = 1) and retracted (`change` = -1) rows."""
        partial_sessions = materialize(self._pieces(messages), "repaired-pieces")
        old_sessions = self.sessions.lookup(
            partial_sessions.select(*SESSION_KEYS), before=batch_id
        )
        new_sessions = self._definition.merge(
            partial_sessions.unionByName(old_sessions)
        )
        deltas = new_sessions.withColumn("change", F.lit(1)).unionByName(
            old_sessions.withColumn("change", F.lit(-1))
        )
        net_changes = materialize(
            _compute_net_changes(deltas, *old_sessions.columns), "revised-sessions"
        )
        latest_session = F.max_by(F.struct(*net_changes.columns), "change").alias(
            "session"
        )
        updates = (
            net_changes.groupBy(*self.sessions.keys)
            .agg(latest_session)
            .select("session.*")
        )
        self.sessions.upsert(updates, batch_id, removed=F.col("change") < 0)
        return net_changes

    def _pieces(self, messages: DataFrame) -> DataFrame:
        readings = strong_readings(
            messages.select("arrived_at", "payload"), self._rules
        )
        return self._definition.pieces(readings, "arrived_ms")

    def _summaries(self, sessions: DataFrame) -> DataFrame:
        reportable = self._definition.finish(sessions).where(self._rules.is_reported())
        return _compute_net_changes(reportable, session_summary().alias("doc_id"))

    def _write_documents(self, df: DataFrame, version_col: str, batch_id: int) -> None:
        documents = df.select("doc_id", document_source("doc_id"), version_col).toDF(
            *self.index.schema.names
        )
        self.index.upsert(documents, batch_id, removed=F.col("doc_version") == 0)


def _compute_net_changes(df: DataFrame, *keys: Column | str) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(F.sum("change").alias("change"))
        .where(F.col("change") != 0)
    )
