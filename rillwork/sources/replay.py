"""Replay a stored table into a streaming job one period at a time, in arrival order."""

import threading

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.functions.times import DAY_MS, window_start
from rillwork.paths import ManagedFolder, PathLike, SharedPath
from rillwork.scratch import create_scratch_folder
from rillwork.sinks.commits import record_or_validate_settings
from rillwork.streaming.deliveries import OutOfOrderInput
from rillwork.streaming.job import StreamJob

_PERIOD = "period_ms"


def write_period_partitions(
    rows: DataFrame,
    time: str,
    period_ms: int = DAY_MS,
    output_folder: ManagedFolder | None = None,
) -> dict[int, ManagedFolder]:
    """Write `rows` to scratch storage in one pass, partitioned by period of the `time` column.

    Return the partition folders keyed by period start, in ascending order.
    """
    root = (output_folder or create_scratch_folder(rows.sparkSession, "periods")).part(
        "rows"
    )
    rows.withColumn(_PERIOD, _period_start(time, period_ms)).write.partitionBy(
        _PERIOD
    ).parquet(str(root))
    period_starts = sorted(
        int(name.partition("=")[2]) for name in root.names() if name.startswith(_PERIOD)
    )
    return {start: root.part(f"{_PERIOD}={start}") for start in period_starts}


class ReplaySource:
    """Replays `rows` as a `stream` with exactly one micro-batch per period, regardless of its file count.

    Delivered periods are retained under `folder`, which should be the job's folder. A replay on the same folder
    resumes after the last delivered period, and raises `OutOfOrderInput` if any delivered period has new rows.
    """

    def __init__(
        self, rows: DataFrame, time: str, folder: PathLike, period_ms: int = DAY_MS
    ):
        self._rows = rows
        self._time = time
        self._period_ms = period_ms
        self._folder = SharedPath(rows.sparkSession, folder) / "replay"
        record_or_validate_settings(self._folder, period_ms=period_ms)
        self._inbox = (self._folder / "inbox").make_folder()
        reader = rows.sparkSession.readStream.schema(rows.schema).option(
            "recursiveFileLookup", True
        )
        self.stream = reader.parquet(str(self._inbox))

    def feed(self, job: StreamJob) -> None:
        """Run `job`, which reads `stream`, through all periods without closing the remaining open windows.

        With multiple queries, the fastest triggers each delivery, so the others may get several periods at once.
        """
        pending = self._rows
        if delivered_starts := list(map(int, self._inbox.names())):
            # The last delivered period may be unprocessed, and must not share a micro-batch with the next.
            job.catch_up()
            is_pending = _period_start(self._time, self._period_ms) > max(
                delivered_starts
            )
            self._require_delivered(pending.where(~is_pending))
            pending = pending.where(is_pending)

        staging_folder = self._folder.new_folder("_waiting")
        try:
            if partitions := write_period_partitions(
                pending, self._time, self._period_ms, staging_folder
            ):
                self._deliver(partitions, job)
        finally:
            staging_folder.discard()

    def _deliver(self, partitions: dict[int, ManagedFolder], job: StreamJob) -> None:
        period_starts = iter(partitions)
        lock = threading.Lock()

        def deliver_next() -> None:
            with lock:
                if (start_ms := next(period_starts, None)) is not None:
                    partitions[start_ms].move_to(self._inbox / str(start_ms))

        deliver_next()
        job.start(poll_ms=0, after_batch=deliver_next).drain()

    def _require_delivered(self, rows: DataFrame) -> None:
        delivered = rows.sparkSession.read.schema(rows.schema).parquet(
            str(self._inbox), recursiveFileLookup=True
        )
        period = _period_start(self._time, self._period_ms)
        if late_row := rows.select(period).exceptAll(delivered.select(period)).first():
            raise OutOfOrderInput(
                f"the period from {late_row[0]} has gained rows since it was delivered"
            )


def _period_start(time: str, period_ms: int) -> Column:
    return window_start(F.unix_millis(time), period_ms)
