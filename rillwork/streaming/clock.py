"""Heartbeats that advance a stream's clock when no data arrives.

A watermark advances only with input, so the last windows of an idle or finished stream would stay
open. A `Clock` unions *heartbeats* into the stream: rows that carry only a timestamp. One kind marks
the end of input, one with a null timestamp requests a flush, and wall-clock mode emits one every second.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.functions.numbers import LONG_MAX
from rillwork.paths import SharedPath

CLOCK_MS = "_clock_ms"
IS_HEARTBEAT = "_is_beat"
END_OF_TIME_MS = LONG_MAX

_END, _FLUSH = "end", "flush"


class Clock:
    """A job's clock. If `wall` is true, rows use processing time: the start time of their micro-batch."""

    def __init__(self, signals_path: SharedPath, wall: bool = False):
        self.wall = wall
        self._signals = signals_path.make_folder()

    def attach(
        self, stream: DataFrame, recorded_ms: Column, counts: Column | None = None
    ) -> DataFrame:
        """Add `CLOCK_MS`, `IS_HEARTBEAT` and heartbeat rows. Rows where `counts` is false only advance the clock."""
        now_ms = F.unix_millis(F.current_timestamp())
        is_heartbeat = F.lit(False) if counts is None else ~counts
        df = stream.withColumns(
            {CLOCK_MS: now_ms if self.wall else recorded_ms, IS_HEARTBEAT: is_heartbeat}
        )

        spark = stream.sparkSession
        signal_ms = F.when(F.col("value").startswith(_END), END_OF_TIME_MS)
        heartbeats = spark.readStream.text(str(self._signals)).select(
            signal_ms.alias(CLOCK_MS)
        )
        if self.wall:
            rate_stream = (
                spark.readStream.format("rate")
                .options(rowsPerSecond=1, numPartitions=1)
                .load()
            )
            heartbeats = heartbeats.union(rate_stream.select(now_ms.alias(CLOCK_MS)))
        return df.unionByName(
            heartbeats.withColumn(IS_HEARTBEAT, F.lit(True)), allowMissingColumns=True
        )

    def has_ended(self) -> bool:
        return any(name.startswith(_END) for name in self._signals.names())

    def end(self) -> None:
        """Send a heartbeat that marks the end of input."""
        self._signal(_END)

    def flush(self) -> None:
        """Send a heartbeat that releases buffered rows without waiting for the clock to pass their timestamp."""
        self._signal(_FLUSH)

    def _signal(self, kind: str) -> None:
        """Write a signal file. The job must not be running, or it could read a partially written file."""
        (self._signals / f"{kind}-{len(self._signals.names())}").write_text(f"{kind}\n")
