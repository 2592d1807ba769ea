"""Count-based windows over a stream of numeric key-value pairs.

State is kept in tables rather than in a stateful processor, which would send all of a key's rows
in a micro-batch to a single Python worker.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillwork.functions.times import MINUTE_MS
from rillwork.jobs.quarantine import Quarantine, rejection_metrics
from rillwork.operators.pairs import pair_windows, window_average
from rillwork.operators.parsing import OK
from rillwork.paths import PathLike
from rillwork.scratch import materialize
from rillwork.sinks.callbacks import BatchSink
from rillwork.sinks.tables import publish_snapshot
from rillwork.streaming.deliveries import MicroBatch, BatchMaterializer
from rillwork.streaming.job import StreamJob

PAIR_COLUMNS = ("arrived_at", "pair_id", "pair_key", "pair_value")
DEFAULT_WINDOW_SIZE = 2
DEFAULT_TIMEOUT_WINDOW_SIZE = 5
DEFAULT_IDLE_MS = MINUTE_MS
_BEFORE_FIRST_BATCH = -1


class CountAverageJob(StreamJob):
    """Emits the truncated average of every `size` consecutive values per key, keeping partial windows in state.

    Complete windows are appended to `windows` and sent to `sink`, which by default prints `(count,average)`.
    Pass the output of `export_pending` as `initial_state` to resume from another deployment.
    """

    def __init__(
        self,
        pairs: DataFrame,
        folder: PathLike,
        *,
        size: int = DEFAULT_WINDOW_SIZE,
        initial_state: DataFrame | None = None,
        sink: BatchSink | None = None,
    ):
        super().__init__(pairs.sparkSession, folder, size=size)
        self._definition = pair_windows(size)
        self._sink = sink or self.printed_lines("printed")
        self.windows = self.append_table(
            "windows",
            "pair_key bigint, window_no bigint, average bigint, printed string",
        )
        self._held = self.upsert_table(
            "state/held",
            "pair_key bigint, windows_done bigint, value_count bigint, value_sum bigint, arrived_ms bigint",
            ["pair_key"],
        )
        if initial_state is not None and not self._held.exists():
            self._held.upsert(self._as_held(initial_state), _BEFORE_FIRST_BATCH)
        validated = _validate_pairs(pairs)
        self.quarantine = Quarantine(self, validated, PAIR_COLUMNS)
        self.route_in_order(
            "windows",
            validated,
            "arrived_at",
            self._advance,
            BatchMaterializer(["pair_id"], rejection_metrics()),
        )

    def export_pending(self) -> DataFrame:
        """Export state to the `pending` table, with one row per key that has an incomplete window.

        The job must be stopped. Any buffered rows are flushed first so the next deployment misses no pairs.
        """
        if self.has_waiting_rows():
            self.flush()
        partial_windows = self._held.read().where(F.col("value_count") > 0)
        pending = partial_windows.select(
            "pair_key", "value_count", "value_sum", "arrived_ms"
        )
        renamed = pending.toDF(
            "pair_key", "pending_count", "pending_sum", "pending_since_ms"
        )
        return publish_snapshot(renamed, self.folder / "pending")

    def _as_held(self, pending: DataFrame) -> DataFrame:
        if not pending.where(F.col("pending_count") >= self._definition.size).isEmpty():
            raise ValueError("the initial state comes from a job with larger windows")
        state = pending.select(
            "pair_key", F.lit(0), "pending_count", "pending_sum", "pending_since_ms"
        )
        return state.toDF(*self._held.schema.names)

    def _advance(self, batch: MicroBatch) -> None:
        pairs = self.quarantine.admit(batch)
        state = self._held.lookup(pairs.select("pair_key"), before=batch.number)
        is_complete = F.col("value_count") == self._definition.size
        next_state_cols = {
            "windows_done": F.when(is_complete, F.col("window_no")).otherwise(
                F.col("window_no") - 1
            ),
            "value_count": F.when(is_complete, 0).otherwise(F.col("value_count")),
            "value_sum": F.when(is_complete, 0).otherwise(F.col("value_sum")),
        }
        windows = materialize(self._definition.numbered(pairs, state), "count-windows")
        emitted = self.windows.append(
            windows.where(is_complete).withColumns(window_average()), batch.number
        )
        self._held.upsert(
            windows.where("is_last").withColumns(next_state_cols), batch.number
        )
        self._sink(emitted, batch.number)


class CountTimeoutJob(StreamJob):
    """Averages every `size` values per key, and flushes a partial window once the key has been idle for `idle_ms`."""

    def __init__(
        self,
        pairs: DataFrame,
        folder: PathLike,
        *,
        size: int = DEFAULT_TIMEOUT_WINDOW_SIZE,
        idle_ms: int = DEFAULT_IDLE_MS,
    ):
        super().__init__(pairs.sparkSession, folder, size=size)
        self._definition = pair_windows(size)
        self._idle_ms = idle_ms
        self.windows = self.append_table(
            "windows",
            "pair_key bigint, first_pair_id bigint, value_count bigint, average bigint, closed_by string",
        )
        self.open_windows = self.state_table(
            "open_windows",
            "pair_key bigint, pair_id bigint, arrived_ms bigint, value_count bigint, value_sum bigint",
        )
        validated = _validate_pairs(pairs)
        self.quarantine = Quarantine(self, validated, PAIR_COLUMNS)
        self.route_in_order(
            "windows",
            validated,
            "arrived_at",
            self._advance,
            BatchMaterializer(["pair_id"], rejection_metrics()),
        )

    def _advance(self, batch: MicroBatch) -> None:
        pairs = self.quarantine.admit(batch)
        state = self.open_windows.read(before=batch.number)
        is_complete = F.col("value_count") == self._definition.size
        closed_windows = batch.close(
            self._definition.with_timeout(pairs, self._idle_ms, state),
            self.open_windows,
            lambda windows: is_complete
            | (windows["arrived_ms"] + self._idle_ms < batch.clock_ms),
        )
        output_cols = {
            "first_pair_id": F.col("pair_id"),
            "closed_by": F.when(is_complete, "count").otherwise("idle"),
            **window_average(),
        }
        self.windows.append(closed_windows.withColumns(output_cols), batch.number)


def _validate_pairs(pairs: DataFrame) -> DataFrame:
    status = (
        F.when(F.isnull("pair_key"), "null_key")
        .when(F.isnull("pair_value"), "null_value")
        .otherwise(OK)
    )
    return pairs.select(
        *PAIR_COLUMNS,
        F.unix_millis("arrived_at").alias("arrived_ms"),
        status.alias("status"),
    )
