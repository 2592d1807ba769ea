"""Base class and lifecycle management for streaming jobs."""

import logging
import threading
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rillwork.functions.times import is_ingestion_time_column, stamped_as_read
from rillwork.paths import PathLike, SharedPath
from rillwork.scratch import scratch_scope
from rillwork.session import parallelism, temporary_settings
from rillwork.sinks.callbacks import BatchSink, line_sink
from rillwork.sinks.commits import CommitLog, record_or_validate_settings
from rillwork.sinks.tables import AppendTable, BufferTable, SnapshotTable, UpsertTable
from rillwork.streaming.clock import Clock
from rillwork.streaming.deliveries import (
    MicroBatchSink,
    MicroBatch,
    BatchMaterializer,
    OutOfOrderInput,
)

logger = logging.getLogger(__name__)

DEFAULT_POLL_MS = 1000
STATUS_POLL_SECONDS = 0.05

# Keep streaming state on disk rather than on the heap. Values set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Tracking the state store's row count costs a lookup per write, so disable it when processing a backlog.
BACKLOG_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}
# On a mounted file system the default manager spawns several processes per rename. This one renames directly.
MOUNTED_FS_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
# Each query copies the session config on startup, so queries must start one at a time.
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class _QuerySpec:
    stream: DataFrame
    sink: BatchSink
    checkpoint: SharedPath
    mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)
    has_watermark: bool = False


class StreamJob:
    """One or more streaming queries whose checkpoints, state and outputs are stored under `folder`.

    Subclasses register their queries in the constructor. A job recreated on the same folder resumes where
    the previous run stopped or failed, without losing or duplicating output. `fixed_settings` determine
    the job's state, so they must not change between runs.

    - `start` runs the job in the background until `stop`; `wait` blocks while it runs.
    - `catch_up` processes the available input and returns, keeping open windows in state.
    - `flush` does the same, and also releases rows buffered until the clock passes their timestamp.
    - `finish` does the same, then signals end of input, which permanently closes all windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: PathLike,
        *,
        wall_clock: bool = False,
        **fixed_settings: int,
    ):
        self.spark = spark
        self.folder = SharedPath(spark, folder)
        if fixed_settings:
            record_or_validate_settings(
                self.folder, wall_clock=wall_clock, **fixed_settings
            )
        self.clock = Clock(self.folder / "signals", wall_clock)
        self._clocks = [self.clock]
        self._routes: list[_QuerySpec] = []
        self._deliveries: list[MicroBatchSink] = []
        self._open_state: list[SnapshotTable] = []
        self._running: list[StreamingQuery] = []

    @cached_property
    def job_id(self) -> str:
        """A stable ID, persisted in the job's folder, that identifies this job in shared outputs."""
        identity_log = CommitLog(self.spark, self.folder / "identity")
        identity_log.add(0, None, {"job_id": uuid.uuid4().hex})
        return identity_log.latest_note()["job_id"]

    def start(
        self,
        poll_ms: int = DEFAULT_POLL_MS,
        after_batch: Callable[[], object] | None = None,
    ) -> Self:
        """Poll for input every `poll_ms` in the background, calling `after_batch` after each micro-batch."""
        if self.clock.has_ended():
            raise RuntimeError(
                f"the job in {self.folder} has finished; new input needs a new folder"
            )
        self._launch({"processingTime": f"{poll_ms} milliseconds"}, after_batch)
        return self

    def wait(self, until: Callable[[], bool] = lambda: False) -> Self:
        """Block until the queries end or `until()` is true, then stop. If one fails, stop the others and raise."""
        try:
            while self._any_active() and not until():
                time.sleep(STATUS_POLL_SECONDS)
        finally:
            self.stop()
        return self

    def stop(self) -> None:
        """Wait for in-flight micro-batches to complete, then stop. Raises if a query has failed."""
        queries, self._running, failures = self._running, [], []
        for query in queries:
            completed_id = _last_batch_id(query)
            while (
                query.isActive
                and query.status["isTriggerActive"]
                and _last_batch_id(query) == completed_id
            ):
                time.sleep(STATUS_POLL_SECONDS)
            # Collect errors first: stopping may cancel a micro-batch that just started, which is not a failure.
            failures += filter(None, [query.exception()])
            query.stop()
        if failures:
            raise failures[0]

    def catch_up(self) -> Self:
        """Process all currently available input, then stop. Open windows remain in state."""
        self._launch({"availableNow": True})
        return self.wait()

    def flush(self, one_delivery: bool = False) -> Self:
        """Catch up, then emit results for the latest timestamp without waiting for more rows with that timestamp.

        The job can continue afterwards, but raises `OutOfOrderInput` if a new row sorts before a flushed one.
        See `finish` for `one_delivery`.
        """
        if not one_delivery:
            self.catch_up()
        for clock in self._clocks:
            clock.flush()
        return self.catch_up()

    def has_waiting_rows(self) -> bool:
        """Return whether there are buffered rows for `flush` to release."""
        return any(batch_sink.has_waiting_rows() for batch_sink in self._deliveries)

    def finish(self, one_delivery: bool = False) -> Self:
        """Process the remaining input, then close all windows. The job cannot accept new input afterwards.

        `one_delivery` saves a micro-batch. Use it only if the source returns all remaining input in one batch.
        """
        if not one_delivery:
            self.catch_up()
        if any(map(_awaits_watermark, self._run_to_end())):
            self._run_to_end()
        return self

    def drain(self) -> Self:
        """Stop a running job once it has caught up and, in wall-clock mode, its last window has closed."""
        if self.clock.wall:
            return self.wait(
                until=lambda: all(map(_is_drained, self._running))
                and not self._has_open_state()
            )
        try:
            for query in self._running:
                query.processAllAvailable()
        finally:
            self.stop()
        return self

    def route(self, name: str, stream: DataFrame, sink: BatchSink) -> None:
        """Register a query with no Spark-managed state that writes every micro-batch to `sink`."""
        self._routes.append(
            _QuerySpec(stream, sink, self.folder / "checkpoints" / name)
        )

    def route_in_order(
        self,
        name: str,
        stream: DataFrame,
        arrival_col: str,
        process_batch: Callable[[MicroBatch], object],
        intake: BatchMaterializer | None = None,
    ) -> None:
        """Register a query whose `process_batch` manages its own state and needs batches in `arrival_col` order.

        In wall-clock mode, that column is set to the processing time. Without an `intake` to materialize each
        batch, the source is read once for the clock and again for each pass that `process_batch` makes.
        """
        if self.clock.wall:
            stream = stream.select(
                *(
                    stamped_as_read(col) if col == arrival_col else col
                    for col in stream.columns
                )
            )
        if intake and is_ingestion_time_column(stream, arrival_col):
            intake = replace(intake, ties=())
        self.route_together(
            name, {self.clock: stream}, arrival_col, process_batch, intake
        )

    def route_together(
        self,
        name: str,
        inputs: Mapping[Clock, DataFrame],
        arrival_col: str,
        process_batch: Callable[[MicroBatch], object],
        intake: BatchMaterializer | None = None,
    ) -> None:
        """Like `route_in_order`, for multiple inputs. Unlike Spark's watermarks, each clock survives a restart."""

        def process_unless_idle(batch: MicroBatch) -> None:
            if not batch.is_idle or self._has_open_state(before=batch.number):
                process_batch(batch)

        clocked_streams = [
            clock.attach(stream, F.unix_millis(arrival_col))
            for clock, stream in inputs.items()
        ]
        batch_sink = MicroBatchSink(
            clocked_streams, self.folder / "state", name, process_unless_idle, intake
        )
        self._deliveries.append(batch_sink)
        self.route(name, batch_sink.stream, batch_sink)

    def route_closed(
        self,
        windows_df: DataFrame,
        table: AppendTable,
        sink: BatchSink | None = None,
        *,
        settings: Mapping[str, str] | None = None,
    ) -> None:
        """Register a windowed query. Windows are appended to `table` as they close, then passed to `sink`.

        A late row for a closed window raises `OutOfOrderInput`, and the error recurs on every restart.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            _recompute_if_committed(batch_df, batch_id, table.commits)
            written_df = table.append(batch_df, batch_id)
            if sink and batch_id in table.commits:
                sink(written_df, batch_id)

        checkpoint = self.folder / "checkpoints" / table.commits.path.name
        self._routes.append(
            _QuerySpec(
                windows_df,
                write_batch,
                checkpoint,
                "append",
                settings or {},
                has_watermark=True,
            )
        )

    def route_updates(self, agg_df: DataFrame, table: UpsertTable) -> None:
        """Register a running aggregation. The keys updated by each micro-batch are upserted into `table`."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            _recompute_if_committed(batch_df, batch_id, table.commits)
            table.upsert(batch_df, batch_id)

        self._routes.append(
            _QuerySpec(
                agg_df,
                upsert_batch,
                self.folder / "checkpoints" / table.commits.path.name,
                "update",
            )
        )

    def include(self, job: "StreamJob") -> None:
        """Attach `job` so that it starts, stops and finishes together with this one."""
        self._routes += job._routes
        self._clocks += job._clocks
        self._deliveries += job._deliveries
        self._open_state += job._open_state

    def extra_clock(self, name: str) -> Clock:
        """Register and return a clock for an additional input, which may end before the job does."""
        self._clocks.append(Clock(self.folder / f"{name}_signals", self.clock.wall))
        return self._clocks[-1]

    def append_table(self, name: str, schema: StructType | str) -> AppendTable:
        return AppendTable(self.spark, self.folder / name, schema)

    def upsert_table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str],
        merge: Mapping[str, Callable[[str], Column]] | None = None,
    ) -> UpsertTable:
        return UpsertTable(self.spark, self.folder / name, schema, keys, merge)

    def state_table(self, name: str, schema: str) -> SnapshotTable:
        """Create a state table for open windows. While it has rows, idle micro-batches are processed too."""
        self._open_state.append(
            SnapshotTable(self.spark, self.folder / "state" / name, schema)
        )
        return self._open_state[-1]

    def buffer_table(self, name: str, schema: str) -> BufferTable:
        """Like `state_table`, but for buffering the rows of an open window."""
        self._open_state.append(
            table := BufferTable(self.spark, self.folder / "state" / name, schema)
        )
        return table

    def printed_lines(self, column: str) -> BatchSink:
        """Return the default sink for jobs that print. It writes `column` as text lines to the `printed` subfolder."""
        return line_sink(self.spark, self.folder / "printed", column)

    def _run_to_end(self) -> list[StreamingQuery]:
        """Signal end of input, run the queries to completion, and return them."""
        for clock in self._clocks:
            clock.end()
        self._launch({"availableNow": True})
        queries = list(self._running)
        self.wait()
        return queries

    def _launch(
        self,
        trigger: Mapping[str, object],
        after_batch: Callable[[], object] | None = None,
    ) -> None:
        if self._running:
            raise RuntimeError(f"the job in {self.folder} is already running")
        defaults = {
            **STATE_SETTINGS,
            "spark.sql.shuffle.partitions": str(parallelism(self.spark)),
        }
        if trigger.get("availableNow"):
            defaults |= BACKLOG_SETTINGS
        if self.folder.is_mounted():
            defaults |= MOUNTED_FS_SETTINGS
        missing_settings = {
            key: value
            for key, value in defaults.items()
            if self.spark.conf.get(key, None) is None
        }
        try:
            for spec in self._routes:
                self._running.append(
                    _start_query(spec, trigger, missing_settings, after_batch)
                )
        except Exception:
            self.stop()
            raise

    def _has_open_state(self, before: int | None = None) -> bool:
        return not all(table.is_empty(before) for table in self._open_state)

    def _any_active(self) -> bool:
        is_active = any(query.isActive for query in self._running)
        return is_active and not any(query.exception() for query in self._running)


def _start_query(
    spec: _QuerySpec,
    trigger: Mapping[str, object],
    settings: Mapping[str, str],
    after_batch: Callable[[], object] | None,
) -> StreamingQuery:
    query_future: Future[StreamingQuery] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        with scratch_scope():
            spec.sink(batch_df, batch_id)
        if spec.has_watermark and _count_dropped_late_rows(query_future.result()):
            raise OutOfOrderInput(
                f"micro-batch {batch_id} held rows for windows that had closed"
            )
        logger.info(
            "micro-batch %d of %s took %.1f s",
            batch_id,
            spec.checkpoint,
            time.monotonic() - start_time,
        )
        if after_batch:
            after_batch()

    writer = (
        spec.stream.writeStream.foreachBatch(process_batch)
        .outputMode(spec.mode)
        .trigger(**trigger)
    )
    with _query_start_lock, temporary_settings(
        spec.stream.sparkSession, {**settings, **spec.settings}
    ):
        query_future.set_result(
            writer.option("checkpointLocation", str(spec.checkpoint)).start()
        )
    return query_future.result()


def _recompute_if_committed(
    batch_df: DataFrame, batch_id: int, commits: CommitLog
) -> None:
    """Evaluate a replayed micro-batch with a no-op write, since Spark only saves state when a batch is computed."""
    if batch_id in commits:
        batch_df.write.format("noop").mode("append").save()


def _last_batch_id(query: StreamingQuery) -> int | None:
    progress = query.lastProgress
    return progress.batchId if progress else None


def _awaits_watermark(query: StreamingQuery) -> bool:
    """Return whether the last micro-batch read input whose watermark only takes effect in the next batch.

    Spark usually runs that batch automatically, but stops after a single micro-batch if a source, such as
    the wall clock or a user-supplied source, cannot determine its end offset in advance.
    """
    progress = query.lastProgress
    return (
        progress is not None
        and "watermark" in progress.eventTime
        and progress.numInputRows > 0
    )


def _is_drained(query: StreamingQuery) -> bool:
    """Return whether the query has no state and only heartbeats left to read."""
    progress = query.lastProgress
    if progress is None:
        return False
    data_sources = [
        source
        for source in progress.sources
        if not source.description.startswith("RateStream")
    ]
    if len(data_sources) == len(progress.sources):
        return not query.status["isDataAvailable"]
    is_idle = all(source.startOffset == source.endOffset for source in data_sources)
    return is_idle and not any(
        operator.numRowsTotal for operator in progress.stateOperators
    )


def _count_dropped_late_rows(query: StreamingQuery) -> int:
    """Count the rows behind the watermark that Spark silently dropped from the micro-batch it just computed.

    Reads the physical plan's metrics, which are available before the commit. The progress report only has
    this count after the commit, at which point a restart would skip those rows.
    """
    dropped_count = 0
    nodes = [query._jsq.streamingQuery().lastExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if (metric := node.metrics().get("numRowsDroppedByWatermark")).isDefined():
            dropped_count += metric.get().value()
        nodes += map(node.children().apply, range(node.children().size()))
    return dropped_count
