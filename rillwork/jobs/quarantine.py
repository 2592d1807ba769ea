"""Quarantine malformed input with its raw text and rejection reason, or fail fast in strict mode."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.operators.basics import compact_for_write
from rillwork.operators.parsing import (
    accepted,
    is_ok,
    parse_feed,
    parse_log,
    parse_readings,
    rejected,
    require_well_formed,
)
from rillwork.operators.sightings import deduplicate_file_reads
from rillwork.paths import PathLike
from rillwork.sinks.tables import SnapshotTable
from rillwork.streaming.deliveries import MicroBatch
from rillwork.streaming.job import StreamJob

# Columns that record the source and raw content of a rejected row.
MESSAGE_TRACE_COLUMNS = ("topic_partition", "topic_offset", "payload")
FEED_TRACE_COLUMNS = ("arrived_at", "line_id", "line_text")
LOG_TRACE_COLUMNS = ("file_path", "line_no", "line_text")


def rejection_metrics() -> dict[str, Column]:
    """Return the `BatchMaterializer` metrics required by `Quarantine.admit`."""
    return {"rejected": F.count_if(~is_ok())}


def null_unless_rejected(col_name: str) -> Column:
    """Null out a raw column for valid rows, so they do not carry data that only the quarantine needs."""
    return F.when(~is_ok(), F.col(col_name)).alias(col_name)


class Quarantine:
    """Stores the `trace_cols` and `status` of rejected `stream` rows in a streaming job's `quarantine` subfolder."""

    def __init__(
        self,
        job: StreamJob,
        stream: DataFrame,
        trace_cols: Sequence[str],
        strict: bool = False,
    ):
        self._table = job.append_table(
            "quarantine", stream.select(*trace_cols).schema.add("status", "string")
        )
        self._trace = trace_cols
        self._strict = strict

    def screen(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Quarantine a micro-batch's rejected rows, or raise in strict mode, and return the valid rows."""
        if self._strict:
            require_well_formed(batch_df, self._trace)
        else:
            self._table.append(compact_for_write(rejected(batch_df)), batch_id)
        return accepted(batch_df)

    def admit(self, batch: MicroBatch) -> DataFrame:
        """Like `screen`, for a batch materialized with `rejection_metrics`. Skips the scan if nothing was rejected."""
        if batch.totals["rejected"]:
            self.screen(batch.fresh, batch.number)
        return batch.rows.where(is_ok())

    def read(self) -> DataFrame:
        """Return all rows quarantined so far."""
        return self._table.read()


class LoadResult(NamedTuple):
    """Result of a batch load. Every input row is in exactly one of `accepted` and `quarantine`.

    These are the two partitions of the `loaded` table, so a rerun replaces both atomically. `all_rows` is
    the full table, including `status`. Columns specific to one partition are null in the other.
    """

    accepted: DataFrame
    quarantine: DataFrame
    all_rows: DataFrame


def load_readings(
    messages: DataFrame, folder: PathLike, strict: bool = False
) -> LoadResult:
    """Parse sensor messages. If `strict`, a malformed message raises `MalformedInputError` and nothing is written."""
    output_cols = [
        "topic_partition",
        "topic_offset",
        "sent_at",
        "arrived_at",
        "user_id",
        "location",
        "intensity",
    ]
    return _load(
        parse_readings(messages), output_cols, MESSAGE_TRACE_COLUMNS, folder, strict
    )


def load_feed(lines: DataFrame, folder: PathLike, strict: bool = False) -> LoadResult:
    """Parse feed lines. A line with an invalid value is quarantined with its event time and original value text."""
    output_cols = [
        "line_id",
        "conn_id",
        "arrived_at",
        "event_ms",
        "value_text",
        "value_number",
    ]
    return _load(
        parse_feed(lines),
        output_cols,
        [*FEED_TRACE_COLUMNS, "event_ms", "value_text"],
        folder,
        strict,
    )


def load_log(lines: DataFrame, folder: PathLike, strict: bool = False) -> LoadResult:
    """Parse log lines from the first read of each non-hidden file."""
    output_cols = ["file_path", "line_no", "found_at", "log_number", "word"]
    return _load(
        parse_log(deduplicate_file_reads(lines)),
        output_cols,
        LOG_TRACE_COLUMNS,
        folder,
        strict,
    )


def _load(
    parsed: DataFrame,
    output_cols: Sequence[str],
    trace_cols: Sequence[str],
    folder: PathLike,
    strict: bool,
) -> LoadResult:
    if strict:
        require_well_formed(parsed, trace_cols)
    raw_cols = (
        null_unless_rejected(name) for name in trace_cols if name not in output_cols
    )
    outcome = F.when(is_ok(), "accepted").otherwise("quarantine").alias("outcome")
    table = SnapshotTable(parsed.sparkSession, f"{folder}/loaded")
    stored = table.replace(
        parsed.select(*output_cols, *raw_cols, "status", outcome),
        partition_by=["outcome"],
    ).drop("outcome")
    return LoadResult(
        accepted(stored).select(*output_cols),
        rejected(stored).select(*trace_cols, "status"),
        stored,
    )
