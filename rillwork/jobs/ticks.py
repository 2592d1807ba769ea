"""Windowed sums and per-source statistics for ticks from parallel sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillwork.functions.numbers import integer_divide
from rillwork.operators.aggregates import Aggregate
from rillwork.operators.windows import DEFAULT_WINDOW_MS
from rillwork.paths import PathLike
from rillwork.sinks.callbacks import BatchSink
from rillwork.streaming.job import StreamJob
from rillwork.streaming.windows import (
    sliding,
    aggregate_tumbling_windows,
    with_watermark,
)

WINDOW_SCHEMA = (
    "tick_key string, window_start_ms bigint, tick_count bigint, total bigint"
)
DEFAULT_SLIDING_MS = 30_000
DEFAULT_LAG_MS = 2000


def tick_totals() -> Aggregate:
    """Return an aggregate that computes the `tick_count`, `total` and truncated `average` of ticks."""
    return Aggregate(
        summarise={"tick_count": F.count("*"), "total": F.sum("tick_value")},
        merge={"tick_count": F.sum("tick_count"), "total": F.sum("total")},
        finish={"average": integer_divide("total", "tick_count")},
    )


class KeyedWindowSumJob(StreamJob):
    """Sums ticks per key in tumbling windows of arrival time, or of wall-clock time if `wall_clock` is set.

    Each closed window is appended to `windows` and passed to `sink`, which by default prints only the total.
    For arrival-time windows, `lag_ms` is the watermark delay that allows for lagging sources. A tick that arrives
    later than that is never dropped: it fails the job, even after a restart.
    """

    def __init__(
        self,
        ticks: DataFrame,
        folder: PathLike,
        *,
        window_ms: int = DEFAULT_WINDOW_MS,
        lag_ms: int = DEFAULT_LAG_MS,
        wall_clock: bool = False,
        sink: BatchSink | None = None,
    ):
        super().__init__(
            ticks.sparkSession,
            folder,
            wall_clock=wall_clock,
            window_ms=window_ms,
            lag_ms=lag_ms,
        )
        self.windows = self.append_table("windows", WINDOW_SCHEMA)
        watermarked = with_watermark(
            self.clock.attach(ticks, F.unix_millis("arrived_at")),
            0 if wall_clock else lag_ms,
        )
        closed = aggregate_tumbling_windows(
            watermarked, ["tick_key"], window_ms, tick_totals().summarise
        )
        self.route_closed(closed, self.windows, sink or self.printed_lines("total"))


class SlidingSumJob(StreamJob):
    """Appends each key's count, sum and truncated average over a window of `window_ms` that slides every `slide_ms`.

    See `KeyedWindowSumJob` for `lag_ms`.
    """

    def __init__(
        self,
        ticks: DataFrame,
        folder: PathLike,
        *,
        window_ms: int = DEFAULT_SLIDING_MS,
        slide_ms: int = DEFAULT_WINDOW_MS,
        lag_ms: int = DEFAULT_LAG_MS,
    ):
        super().__init__(
            ticks.sparkSession,
            folder,
            window_ms=window_ms,
            slide_ms=slide_ms,
            lag_ms=lag_ms,
        )
        self.windows = self.append_table("windows", f"{WINDOW_SCHEMA}, average bigint")
        watermarked = with_watermark(
            self.clock.attach(ticks, F.unix_millis("arrived_at")), lag_ms
        )
        self.route_closed(
            sliding(watermarked, ["tick_key"], window_ms, slide_ms, tick_totals()),
            self.windows,
        )


class SourceStatsJob(StreamJob):
    """Upserts each source instance's tick count, total and latest tick into `accounts`."""

    def __init__(self, ticks: DataFrame, folder: PathLike):
        super().__init__(ticks.sparkSession, folder)
        self.accounts = self.upsert_table(
            "accounts",
            "source_id bigint, tick_count bigint, total bigint, last_tick_id bigint, last_seen_ms bigint",
            ["source_id"],
        )
        latest_tick = F.max(F.struct("arrived_at", "tick_id"))
        source_stats = ticks.groupBy("source_id").agg(
            F.count("*").alias("tick_count"),
            F.sum("tick_value").alias("total"),
            latest_tick["tick_id"].alias("last_tick_id"),
            F.unix_millis(latest_tick["arrived_at"]).alias("last_seen_ms"),
        )
        self.route_updates(source_stats, self.accounts)
