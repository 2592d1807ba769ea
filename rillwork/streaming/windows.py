"""Tumbling, sliding and session windows over arrival time, using Spark's watermark and state store.

Each aggregation takes a stream from `with_watermark` and, in append mode, emits each window once, after
the clock passes its end. Rows are partially aggregated in each task before the shuffle, so a hot key
costs one state store update per window per micro-batch.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.functions.times import DAY_MS, window_start
from rillwork.operators.aggregates import Aggregate, alias_columns
from rillwork.streaming.clock import CLOCK_MS, END_OF_TIME_MS, IS_HEARTBEAT

# Spark's watermark starts in 1970 and would drop earlier rows, so timestamps are shifted forward by 100,000
# calendar years: progress reports show 2024 as +102024. An arrival time further than that from 1970 fails the job.
SHIFT_MS = 250 * 146_097 * DAY_MS
_SHIFTED_END_MS = 5 * SHIFT_MS // 2
_TIME = "_shifted_time"

# Merge sessions within each task before the shuffle; otherwise one task would receive all rows of a hot key.
SESSION_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def with_watermark(stream: DataFrame, delay_ms: int = 0) -> DataFrame:
    """Set a watermark `delay_ms` behind the clock column added by `Clock.attach`, and drop heartbeat rows."""
    shifted_ms = (
        F.when(
            F.col(CLOCK_MS).between(1 - SHIFT_MS, SHIFT_MS), F.col(CLOCK_MS) + SHIFT_MS
        )
        .when(F.col(CLOCK_MS) == END_OF_TIME_MS, _SHIFTED_END_MS)
        .when(F.col(IS_HEARTBEAT), 1)
        .otherwise(
            F.raise_error(
                F.format_string("the arrival time %d is out of range", CLOCK_MS)
            )
        )
    )
    shifted_df = stream.withColumn(_TIME, F.timestamp_millis(shifted_ms))
    # Shifted times are positive. Referencing the column stops Catalyst from pushing the filter below the watermark.
    is_heartbeat = F.col(IS_HEARTBEAT) & (F.unix_millis(_TIME) > 0)
    return (
        shifted_df.withWatermark(_TIME, _format_duration(delay_ms))
        .where(~is_heartbeat)
        .drop(IS_HEARTBEAT)
    )


def aggregate_tumbling_windows(
    stream: DataFrame,
    keys: Sequence[str],
    window_ms: int,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Return the keys, `window_start_ms` and the aggregates for each epoch-aligned tumbling window."""
    start_col = window_start(CLOCK_MS, window_ms).alias("window_start_ms")
    return (
        stream.groupBy(*keys, start_col, _window(_TIME, window_ms, window_ms))
        .agg(*alias_columns(aggregates))
        .drop("window")
    )


def sliding(
    stream: DataFrame,
    keys: Sequence[str],
    window_ms: int,
    slide_ms: int,
    aggregate: Aggregate,
) -> DataFrame:
    """Aggregate over sliding windows of length `window_ms` that start every `slide_ms`.

    Each row is aggregated once, into a non-overlapping pane; only the panes are duplicated across windows.
    """
    pane_ms = math.gcd(window_ms, slide_ms)
    panes_df = stream.groupBy(*keys, _window(_TIME, pane_ms, pane_ms)).agg(
        *alias_columns(aggregate.summarise)
    )
    windows_df = panes_df.groupBy(*keys, _window("window", window_ms, slide_ms)).agg(
        *alias_columns(aggregate.merge)
    )
    return windows_df.withColumns(
        {"window_start_ms": _to_unshifted_ms("window.start"), **aggregate.finish}
    ).drop("window")


def sessions(
    stream: DataFrame, keys: Sequence[str], gap_ms: int, aggregate: Aggregate
) -> DataFrame:
    """Return the keys, `start_ms`, `last_ms`, `end_ms` and the aggregate per session. Run with `SESSION_SETTINGS`."""
    grouped = stream.groupBy(*keys, F.session_window(_TIME, _format_duration(gap_ms)))
    sessions_df = grouped.agg(
        F.max(CLOCK_MS).alias("last_ms"), *alias_columns(aggregate.summarise)
    )
    bounds = {
        "start_ms": _to_unshifted_ms("session_window.start"),
        "end_ms": F.col("last_ms") + gap_ms,
    }
    return sessions_df.withColumns({**bounds, **aggregate.finish}).drop(
        "session_window"
    )


def _window(time_col: str, window_ms: int, slide_ms: int) -> Column:
    return F.window(
        time_col,
        _format_duration(window_ms),
        _format_duration(slide_ms),
        _format_duration(SHIFT_MS % slide_ms),
    )


def _to_unshifted_ms(time_col: str) -> Column:
    return F.unix_millis(time_col) - SHIFT_MS


def _format_duration(duration_ms: int) -> str:
    return f"{duration_ms} milliseconds"
