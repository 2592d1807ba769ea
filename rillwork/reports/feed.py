"""Event-time reports for the feed: late data, window firing times and out-of-order lines per connection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillwork.functions.numbers import zero_if_null, saturating_difference, sum_where
from rillwork.operators.aggregates import alias_columns
from rillwork.operators.feed import (
    FEED_ORDER,
    delivery_delay,
    valid_lines,
    window_aggregates,
)
from rillwork.operators.lateness import DEFAULT_WINDOWS, EventWindows
from rillwork.operators.ordered import preceding_max, running_max, scan
from rillwork.operators.windows import DEFAULT_WINDOW_MS

CANDIDATE_DELAYS_MS = (0, 1000, 5000, 30_000, 600_000, 3_600_000)


def on_time_sums(
    lines: DataFrame, windows: EventWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Aggregate on-time `lines` per window, reproducing the event-time job's output in batch."""
    on_time_lines = windows.mark_late(
        valid_lines(lines), FEED_ORDER, {"late": 0}
    ).where(~F.col("late"))
    return on_time_lines.groupBy("window_start_ms").agg(
        *alias_columns(window_aggregates())
    )


def window_firing(
    lines: DataFrame, windows: EventWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Return the line that closes each window, its arrival time and the delay since the window's end."""
    closed_ms = F.unix_millis("closer.arrived_at")
    return windows.closing_rows(valid_lines(lines), FEED_ORDER, {"closer": 0}).select(
        "window_start_ms",
        F.col("closer.line_id").alias("closing_line_id"),
        closed_ms.alias("closed_ms"),
        saturating_difference(
            closed_ms - windows.window_ms, F.col("window_start_ms")
        ).alias("wait_ms"),
    )


def delay_sweep(
    lines: DataFrame,
    delays_ms: Sequence[int] = CANDIDATE_DELAYS_MS,
    window_ms: int = DEFAULT_WINDOW_MS,
) -> DataFrame:
    """Report the late data each candidate watermark delay would drop. All candidates are evaluated together."""
    delay_by_flag = {f"late_by_{delay_ms}": delay_ms for delay_ms in delays_ms}
    flagged_lines = EventWindows(window_ms, delay_ms=0).mark_late(
        valid_lines(lines), FEED_ORDER, delay_by_flag
    )
    window_stats = flagged_lines.groupBy("window_start_ms").agg(
        F.count("*").alias("lines"),
        F.array(*(F.count_if(flag) for flag in delay_by_flag)).alias("late_lines"),
        F.array(
            *(sum_where(F.col(flag), "value_number") for flag in delay_by_flag)
        ).alias("late_totals"),
    )
    delay_stats = [
        F.struct(
            F.lit(delay_ms).cast("bigint").alias("delay_ms"),
            zero_if_null(F.sum("lines")).alias("valid_lines"),
            zero_if_null(F.sum(F.get("late_lines", index))).alias("late_lines"),
            zero_if_null(F.sum(F.get("late_totals", index))).alias("late_total"),
            F.count_if(F.get("late_lines", index) > 0).alias("windows_hit"),
        )
        for index, delay_ms in enumerate(delay_by_flag.values())
    ]
    return window_stats.agg(F.array(*delay_stats).alias("outcomes")).select(
        F.inline("outcomes")
    )


def disorder_profile(lines: DataFrame) -> DataFrame:
    """Report out-of-orderness, the longest gap between arrivals and the minimum delay within each connection."""
    running_aggregates = {
        "newest_ms": running_max("event_ms"),
        "previous_at": preceding_max("arrived_at"),
    }
    scanned_lines = scan(
        valid_lines(lines), ["conn_id"], FEED_ORDER, running_aggregates
    )
    out_of_order_ms = saturating_difference(F.col("newest_ms"), F.col("event_ms"))
    return scanned_lines.groupBy("conn_id").agg(
        F.count("*").alias("valid_lines"),
        F.count_if(out_of_order_ms > 0).alias("disordered_lines"),
        F.max(out_of_order_ms).alias("max_disorder_ms"),
        F.max(F.unix_millis("arrived_at") - F.unix_millis("previous_at")).alias(
            "longest_silence_ms"
        ),
        F.min(delivery_delay()).alias("min_delay_ms"),
    )
