"""Micro-batch processing of arrival-ordered streams, for jobs that keep their state in tables.

Spark's stateful processors send all rows for a key to one task. A job that instead unions its stored
state with each micro-batch can use the batch operators, which distribute a hot key across tasks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.functions.numbers import LONG_MIN
from rillwork.operators.aggregates import alias_columns
from rillwork.paths import SharedPath
from rillwork.scratch import materialize, materialize_with_metrics
from rillwork.sinks.commits import CommitLog
from rillwork.sinks.tables import VERSIONS_KEPT, BufferTable, SnapshotTable
from rillwork.streaming.clock import CLOCK_MS, END_OF_TIME_MS, IS_HEARTBEAT

# Row ID in a materialized micro-batch; increases monotonically in each task's read order.
READ_NO = "_read_no"
_INPUT_NO = "_input_no"


class OutOfOrderInput(RuntimeError):
    """Raised when rows reach a job after its clock has passed their arrival time."""


@dataclass(frozen=True)
class BatchMaterializer:
    """Settings for materializing a micro-batch, so that a job making several passes reads the source only once.

    `condense` reduces the batch first, and `measures` are metrics collected during the write. `ties` are the
    tiebreaker columns for rows with equal timestamps. If set, rows at the latest timestamp are buffered until
    the clock passes it, since the next micro-batch may contain rows that sort before them.
    """

    ties: Sequence[str] = ()
    measures: Mapping[str, Column] = field(default_factory=dict)
    condense: Callable[[DataFrame], DataFrame] = lambda df: df


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch of unordered `rows` that are ready to process. No later row has a timestamp before `clock_ms`.

    `fresh` holds the newly read rows and `totals` their metrics. Unlike `fresh`, `rows` excludes newly
    buffered rows and includes those released from the buffer. `previous_ms` is the clock before this
    batch, and `is_idle` means the batch has no rows at all.
    """

    rows: DataFrame
    fresh: DataFrame
    totals: Mapping[str, Any]
    number: int
    previous_ms: int
    clock_ms: int
    is_idle: bool

    @property
    def is_last(self) -> bool:
        return self.clock_ms == END_OF_TIME_MS

    def close(
        self,
        windows: DataFrame,
        state: SnapshotTable,
        is_closed: Callable[[DataFrame], Column],
        **metadata: Any,
    ) -> DataFrame:
        """Return the closed `windows` and save the open ones as the new `state`. All close at the end of input."""
        if self.is_last:
            state.clear(self.number)
            return windows
        materialized_df = materialize(windows, "windows")
        state.replace(
            materialized_df.where(~is_closed(materialized_df)), self.number, **metadata
        )
        return materialized_df.where(is_closed(materialized_df))


class MicroBatchSink:
    """A sink for `stream` that calls `process_batch` with each micro-batch and the minimum clock across inputs.

    A micro-batch with rows older than their input's clock raises `OutOfOrderInput` before any of its
    output is written, and does so again after every restart.
    """

    def __init__(
        self,
        streams: Sequence[DataFrame],
        state_path: SharedPath,
        name: str,
        process_batch: Callable[[MicroBatch], object],
        intake: BatchMaterializer | None,
    ):
        """Union `streams`, which must come from `Clock.attach`. Columns missing from an input are filled with null."""
        tagged_dfs = (
            stream.withColumn(_INPUT_NO, F.lit(input_no))
            for input_no, stream in enumerate(streams)
        )
        self.stream = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            tagged_dfs,
        )
        self._inputs = range(len(streams))
        self._step = process_batch
        self._intake = intake
        self._clock_log = CommitLog(state_path.spark, state_path / f"{name}_clock")
        self._waiting = BufferTable(state_path.spark, state_path / f"{name}_waiting")

    def has_waiting_rows(self) -> bool:
        return not self._waiting.is_empty()

    def __call__(self, batch_df: DataFrame, number: int) -> None:
        new_df, metrics = self._read(batch_df)
        metadata = self._clock_log.latest_note(number)
        previous_ms = metadata.get("clocks_ms", [LONG_MIN for _ in self._inputs])
        clocks_ms = list(previous_ms)
        for input_no in self._inputs:
            if (first_ms := metrics[f"_first_{input_no}"]) is not None:
                if first_ms < previous_ms[input_no]:
                    raise OutOfOrderInput(
                        f"micro-batch {number} starts at {first_ms}, before {previous_ms[input_no]}"
                    )
                clocks_ms[input_no] = metrics[f"_last_{input_no}"]

        batch = MicroBatch(
            new_df,
            new_df,
            metrics,
            number,
            min(previous_ms),
            min(clocks_ms),
            not metrics["_rows"],
        )
        self._step(
            self._hold_ties(batch) if self._intake and self._intake.ties else batch
        )
        self._clock_log.add(number, None, {"clocks_ms": clocks_ms})
        self._clock_log.expire(keep=self._clock_log.numbers()[-VERSIONS_KEPT:])

    def _read(self, batch_df: DataFrame) -> tuple[DataFrame, Mapping[str, Any]]:
        aggregates = {
            "_rows": F.count_if(~F.col(IS_HEARTBEAT)),
            "_flushes": F.count_if(F.isnull(CLOCK_MS)),
        }
        for input_no in self._inputs:
            clock_ms = F.when(F.col(_INPUT_NO) == input_no, F.col(CLOCK_MS))
            aggregates |= {
                f"_first_{input_no}": F.min(clock_ms),
                f"_last_{input_no}": F.max(clock_ms),
            }
        if self._intake is None:
            metrics = batch_df.agg(*alias_columns(aggregates)).first().asDict()
        else:
            reduced_df = self._intake.condense(
                batch_df.withColumn(READ_NO, F.monotonically_increasing_id())
            )
            batch_df, metrics = materialize_with_metrics(
                reduced_df, "micro-batch", **aggregates, **self._intake.measures
            )
        return (
            batch_df.where(~F.col(IS_HEARTBEAT)).drop(IS_HEARTBEAT, _INPUT_NO),
            metrics,
        )

    def _hold_ties(self, batch: MicroBatch) -> MicroBatch:
        batch_id = batch.number
        is_flush = bool(batch.totals["_flushes"])
        last_flushed_key = self._require_after_flush(batch)
        release_all = batch.is_last or is_flush
        is_ready = F.lit(True) if release_all else F.col(CLOCK_MS) < batch.clock_ms
        release_buffer = release_all or batch.clock_ms > batch.previous_ms

        ready = replace(batch, rows=batch.fresh.where(is_ready))
        if release_buffer and not self._waiting.is_empty(before=batch_id):
            ready = replace(
                ready,
                rows=ready.rows.unionByName(self._waiting.read(before=batch_id)),
                is_idle=False,
            )
        if is_flush and not ready.is_idle:
            (last_flushed_key,) = ready.rows.agg(
                F.to_json(F.max(F.struct(CLOCK_MS, *self._intake.ties)))
            ).first()
        pending_df = (
            None if release_all or batch.is_idle else batch.fresh.where(~is_ready)
        )
        self._waiting.extend(
            pending_df, batch_id, afresh=release_buffer, flushed=last_flushed_key
        )
        return ready

    def _require_after_flush(self, batch: MicroBatch) -> str | None:
        """Raise if a row sorts before the last flushed row. Return the flushed sort key until the clock advances."""
        last_flushed_key = self._waiting.note(before=batch.number).get("flushed")
        if last_flushed_key and batch.totals["_first_0"] == batch.previous_ms:
            sort_keys = batch.fresh.select(CLOCK_MS, *self._intake.ties)
            if not sort_keys.where(
                F.struct("*") < F.from_json(F.lit(last_flushed_key), sort_keys.schema)
            ).isEmpty():
                raise OutOfOrderInput(
                    f"micro-batch {batch.number} has a row before the flushed {last_flushed_key}"
                )
        return last_flushed_key if batch.clock_ms == batch.previous_ms else None
