"""Event-time windows with a per-row watermark.

Spark's built-in watermark advances only between micro-batches, so which rows it drops depends on
the batch boundaries. Here each row's watermark is derived from the maximum event time of all
preceding rows, so the result depends only on the data.

Detecting late rows does not require sorting the input: a row is late if and only if it arrives after
the row that closed its window, and those closing rows are found by an aggregation.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.functions.numbers import LONG_MIN, saturating_difference
from rillwork.functions.times import has_elapsed, window_start
from rillwork.operators.aggregates import alias_columns
from rillwork.operators.basics import join_skew_aware
from rillwork.operators.ordered import preceding_max, preceding_min, running_min, scan
from rillwork.scratch import materialize


@dataclass(frozen=True)
class EventWindows:
    """Tumbling windows of `window_ms` over `event_ms`; the watermark lags the maximum event time by `delay_ms`.

    In every method, `order` lists the columns that define arrival order. They must not contain nulls.
    """

    window_ms: int = 5000
    delay_ms: int = 1000

    def __post_init__(self) -> None:
        if self.window_ms < 1 or self.delay_ms < 0:
            raise ValueError(
                f"the window must be positive and the delay not negative, unlike in {self}"
            )

    def start(self) -> Column:
        """Return the start of the window containing the row's `event_ms`."""
        return window_start("event_ms", self.window_ms)

    def is_closed(self, max_event_ms: Column | str, grace_ms: int = 0) -> Column:
        """Return whether the watermark for `max_event_ms` is at least `grace_ms` past the end of the row's window."""
        return has_elapsed(max_event_ms, "window_start_ms", self._open_for(grace_ms))

    def audit(self, df: DataFrame, order: Sequence[str]) -> DataFrame:
        """Add `window_start_ms`, the `newest_ms` and `watermark_ms` as of each row's arrival, and a `late` flag.

        A row behind the watermark is not late as long as its window is open. This sorts all rows,
        so prefer `mark_late` where the watermark itself is not needed.
        """
        scanned = scan(df, [], order, {"newest_ms": preceding_max("event_ms")})
        return scanned.withColumn("window_start_ms", self.start()).withColumns(
            {
                "watermark_ms": saturating_difference(
                    F.col("newest_ms"), F.lit(self.delay_ms)
                ),
                "late": self.is_closed("newest_ms"),
            }
        )

    def mark_late(
        self,
        df: DataFrame,
        order: Sequence[str],
        grace_periods_ms: Mapping[str, int],
        newest_so_far: int | None = None,
    ) -> DataFrame:
        """Add `window_start_ms` and one flag per named grace period, true if the row arrived after it expired.

        A grace period of 0 flags every late row. `newest_so_far` is the maximum event time seen before `df`.
        """
        windowed = df.withColumn("window_start_ms", self.start())
        joined = join_skew_aware(
            windowed,
            self.closing_rows(df, order, grace_periods_ms),
            ["window_start_ms"],
            "left",
        )
        after_close = {
            name: F.coalesce(F.col(name) < F.struct(*order), F.lit(False))
            for name in grace_periods_ms
        }
        prev_max_ms = F.lit(newest_so_far).cast("bigint")
        flags = {
            name: after_close[name] | self.is_closed(prev_max_ms, grace_ms)
            for name, grace_ms in grace_periods_ms.items()
        }
        return joined.select(*df.columns, "window_start_ms", *alias_columns(flags))

    def closing_rows(
        self, df: DataFrame, order: Sequence[str], grace_periods_ms: Mapping[str, int]
    ) -> DataFrame:
        """Return one row per window in `df`: `window_start_ms` and the closing row for each named grace period.

        A closing row is a struct of its `order` columns, or null if there is none. Each row closes all
        windows up to some window start, so only the first row per such start matters. A running minimum
        in descending order of window start then yields each window's closing row.
        """
        start_exprs = {
            "_own": self.start(),
            **{
                name: self._closes_up_to(grace_ms)
                for name, grace_ms in grace_periods_ms.items()
            },
        }
        first_arrivals = df.groupBy(*alias_columns(start_exprs)).agg(
            F.min(F.struct(*order)).alias("first")
        )
        candidates = {
            name: F.min(F.when(F.col("role") == name, F.col("first")))
            for name in grace_periods_ms
        }
        window_starts = (
            first_arrivals.unpivot(
                "first", list(start_exprs), "role", "window_start_ms"
            )
            .dropna(subset="window_start_ms")
            .groupBy("window_start_ms")
            .agg(
                F.bool_or(F.col("role") == "_own").alias("has_rows"),
                *alias_columns(candidates),
            )
            .withColumn("backwards", F.bitwise_not("window_start_ms"))
        )
        running_mins = {name: running_min(name) for name in grace_periods_ms}
        closing_positions = scan(
            materialize(window_starts, "window-starts"), [], ["backwards"], running_mins
        )
        return closing_positions.where("has_rows").select(
            "window_start_ms", *grace_periods_ms
        )

    def on_time_for_slowest(
        self, df: DataFrame, order: Sequence[str], source_col: str, progress: DataFrame
    ) -> DataFrame:
        """Return the rows that are on time under the minimum watermark across sources, with `window_start_ms` added.

        `progress` lists all sources, each with its maximum `event_ms` before `df`, or null. A source keeps
        every window beyond its watermark open until that watermark next advances. A window closes at the
        last such advance, so windows never need to be cross-joined with sources.
        """
        # Progress from earlier input has a null position, which sorts first.
        events = df.select(source_col, "event_ms", F.struct(*order).alias("position"))
        events = events.unionByName(progress, allowMissingColumns=True)
        events = events.unionByName(
            progress.select(source_col), allowMissingColumns=True
        )
        last_closed_start = F.coalesce(self._closes_up_to(0), F.lit(LONG_MIN)).alias(
            "window_start_ms"
        )
        advances = events.groupBy(source_col, last_closed_start).agg(
            F.min(F.struct("position")).alias("first")
        )
        advances = materialize(
            advances.withColumn("backwards", F.bitwise_not("window_start_ms")),
            "source-levels",
        )
        with_next_advance = scan(
            advances, [source_col], ["backwards"], {"next": preceding_min("first")}
        )

        open_until = F.struct(F.isnull("next").alias("never"), "next.position").alias(
            "held_until"
        )
        window_starts = df.select(self.start().alias("window_start_ms"))
        watermark_holds = with_next_advance.select(
            "window_start_ms", open_until
        ).unionByName(window_starts, allowMissingColumns=True)
        watermark_holds = materialize(
            watermark_holds.groupBy("window_start_ms").agg(
                F.max("held_until").alias("held_until")
            ),
            "holds",
        )
        closing_positions = scan(
            watermark_holds,
            [],
            ["window_start_ms"],
            {"closing": preceding_max("held_until")},
        )

        joined = join_skew_aware(
            df.withColumn("window_start_ms", self.start()),
            closing_positions,
            ["window_start_ms"],
        )
        is_on_time = F.col("closing.never") | (
            F.struct(*order) <= F.col("closing.position")
        )
        return joined.where(is_on_time).select(*df.columns, "window_start_ms")

    def _closes_up_to(self, grace_ms: int) -> Column:
        """Return the start of the latest window whose grace period has expired at the row's `event_ms`."""
        return window_start(
            F.try_subtract("event_ms", F.lit(self._open_for(grace_ms))), self.window_ms
        )

    def _open_for(self, grace_ms: int) -> int:
        """Return the event-time duration from a window's start until its grace period expires."""
        return self.window_ms + self.delay_ms + grace_ms


DEFAULT_WINDOWS = EventWindows()
