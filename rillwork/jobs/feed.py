"""Event-time window sums over the `epoch_millis,value` feed: three late-data strategies, plus monitoring and repair."""

from abc import ABC, abstractmethod
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.functions.numbers import greatest_non_null, zero_if_null, sum_where
from rillwork.functions.text import format_tuple
from rillwork.functions.times import HOUR_MS, MINUTE_MS
from rillwork.jobs.quarantine import (
    FEED_TRACE_COLUMNS,
    Quarantine,
    rejection_metrics,
    null_unless_rejected,
)
from rillwork.operators.aggregates import alias_columns
from rillwork.operators.basics import compact_for_write
from rillwork.operators.feed import (
    FEED_ORDER,
    delivery_delay,
    valid_lines,
    window_aggregates,
)
from rillwork.operators.lateness import DEFAULT_WINDOWS, EventWindows
from rillwork.operators.parsing import parse_feed
from rillwork.operators.sketches import quantile_sketch, quantiles
from rillwork.operators.windows import aggregate_windows
from rillwork.paths import PathLike
from rillwork.scratch import materialize, materialize_with_metrics
from rillwork.sinks.callbacks import BatchSink
from rillwork.sinks.tables import UpsertTable, publish_snapshot
from rillwork.streaming.clock import CLOCK_MS, END_OF_TIME_MS
from rillwork.streaming.deliveries import READ_NO, MicroBatch, BatchMaterializer
from rillwork.streaming.job import StreamJob

SUM_SCHEMA = "window_start_ms bigint, line_count bigint, total bigint"
DEFAULT_LATENESS_MS = MINUTE_MS
DELAY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


class _LineWatermarkJob(StreamJob, ABC):
    """Base job that sums on-time lines using a watermark that advances per line, regardless of batch boundaries.

    State consists of the open windows, one of which always contains the latest event. `raw_text` is an
    expression for the part of `line_text` to retain after parsing.
    """

    def __init__(
        self,
        lines: DataFrame,
        folder: PathLike,
        windows: EventWindows,
        strict: bool,
        raw_text: Column,
    ):
        super().__init__(lines.sparkSession, folder, **asdict(windows))
        self._definition = windows
        self.open_windows = self.state_table(
            "open_windows", f"{SUM_SCHEMA}, value_text string, event_ms bigint"
        )
        self.quarantine = Quarantine(self, lines, FEED_TRACE_COLUMNS, strict)
        parsed = parse_feed(lines.select(*FEED_TRACE_COLUMNS)).withColumn(
            "line_text", raw_text
        )
        self.route_in_order(
            "windows",
            parsed,
            "arrived_at",
            self._advance,
            BatchMaterializer(["line_id"], rejection_metrics()),
        )

    @abstractmethod
    def _advance(self, batch: MicroBatch) -> None:
        """Process one micro-batch."""

    def _mark_late(self, batch: MicroBatch, **grace_periods_ms: int) -> DataFrame:
        """Return each valid line as a partial sum, with the lateness flags from `EventWindows.mark_late`."""
        sums = self.quarantine.admit(batch).withColumns(
            {"line_count": F.lit(1), "total": F.col("value_number")}
        )
        return self._definition.mark_late(
            sums, [*FEED_ORDER, READ_NO], grace_periods_ms, self._newest_event(batch)
        )

    def _newest_event(self, batch: MicroBatch) -> int | None:
        """Return the maximum event time across all previous micro-batches."""
        if not self.open_windows.exists(before=batch.number):
            return None
        return (
            self.open_windows.read(before=batch.number)
            .agg(F.max("event_ms"))
            .first()[0]
        )

    def _close_windows(self, on_time: DataFrame, batch: MicroBatch) -> DataFrame:
        """Merge partial sums into state, save the windows that remain open, and return the closed ones."""
        state = self.open_windows.read(before=batch.number)
        return batch.close(
            _merge_partial_sums(on_time.select(*state.columns).unionByName(state)),
            self.open_windows,
            lambda sums: self._definition.is_closed(
                sums.agg(F.max("event_ms")).scalar()
            ),
        )


class EventTimeSumJob(_LineWatermarkJob):
    """Appends each window's sum to `windows` once, when the window closes, and drops late lines.

    Closed windows are also sent to `sink`, which by default prints `(time,value)`: the emission time
    and the total. A single-line window uses that line's event time and original value text instead.
    If `strict`, a malformed line fails the job instead of being quarantined.
    """

    def __init__(
        self,
        lines: DataFrame,
        folder: PathLike,
        *,
        windows: EventWindows = DEFAULT_WINDOWS,
        strict: bool = False,
        sink: BatchSink | None = None,
    ):
        super().__init__(
            lines, folder, windows, strict, null_unless_rejected("line_text")
        )
        self.windows = self.append_table(
            "windows", f"{SUM_SCHEMA}, printed_value string, printed string"
        )
        self._sink = sink or self.printed_lines("printed")

    def _advance(self, batch: MicroBatch) -> None:
        closed_windows = self._close_windows(
            self._mark_late(batch, late=0).where(~F.col("late")), batch
        )
        is_single_line = F.col("line_count") == 1
        time_ms = F.when(is_single_line, F.col("event_ms")).otherwise(
            F.unix_millis(F.current_timestamp())
        )
        value = F.when(is_single_line, F.col("value_text")).otherwise(
            F.col("total").cast("string")
        )
        results = closed_windows.withColumns(
            {"printed_value": value, "printed": format_tuple(time_ms, value)}
        )
        self._sink(self.windows.append(results, batch.number), batch.number)


class CorrectedSumJob(_LineWatermarkJob):
    """Upserts each window into `sums` when it closes and applies corrections for another `lateness_ms` of event time.

    Lines beyond the allowed lateness are appended to `dropped` in raw form.
    """

    def __init__(
        self,
        lines: DataFrame,
        folder: PathLike,
        *,
        windows: EventWindows = DEFAULT_WINDOWS,
        lateness_ms: int = DEFAULT_LATENESS_MS,
        strict: bool = False,
    ):
        super().__init__(lines, folder, windows, strict, F.col("line_text"))
        self._lateness_ms = lateness_ms
        self.dropped = self.append_table(
            "dropped", lines.select(*FEED_TRACE_COLUMNS).schema
        )
        self.sums = self.upsert_table(
            "sums",
            "window_start_ms bigint, on_time_lines bigint, correction_lines bigint, total bigint",
            ["window_start_ms"],
            merge={"on_time_lines": F.sum, "correction_lines": F.sum, "total": F.sum},
        )

    def _advance(self, batch: MicroBatch) -> None:
        # Compute all three outputs in one pass: dropped lines stay as individual rows, the rest are aggregated.
        flagged = self._mark_late(batch, late=0, too_late=self._lateness_ms)
        raw = F.when(F.col("too_late"), F.struct(*FEED_TRACE_COLUMNS, READ_NO)).alias(
            "raw"
        )
        partial_sums = materialize(
            _merge_partial_sums(flagged, "late", raw), "marked-sums"
        )
        self.dropped.append(
            partial_sums.where(F.isnotnull("raw")).select("raw.*"), batch.number
        )

        closed_windows = self._close_windows(
            partial_sums.where(~F.col("late")), batch
        ).withColumn("late", F.lit(False))
        corrections = partial_sums.where(F.col("late") & F.isnull("raw")).drop("raw")
        changes = (
            closed_windows.unionByName(corrections)
            .groupBy("window_start_ms")
            .agg(
                sum_where(~F.col("late"), "line_count").alias("on_time_lines"),
                sum_where(F.col("late"), "line_count").alias("correction_lines"),
                F.sum("total").alias("total"),
            )
        )
        self.sums.upsert(changes, batch.number)


class MicroBatchSumJob(StreamJob):
    """Computes event-time sums using a watermark that advances only between micro-batches.

    Results are exact over the full 64-bit time range. Each micro-batch is read once and aggregated by window,
    making this the cheapest strategy, but which lines count as late depends on batch boundaries.
    """

    def __init__(
        self,
        lines: DataFrame,
        folder: PathLike,
        *,
        windows: EventWindows = DEFAULT_WINDOWS,
    ):
        super().__init__(lines.sparkSession, folder, **asdict(windows))
        self._definition = windows
        self.windows = self.append_table("windows", SUM_SCHEMA)
        self.open_windows = self.state_table("open_windows", SUM_SCHEMA)
        values = valid_lines(lines).select("event_ms", "value_number")
        self.route("sums", self.clock.attach(values, F.col("event_ms")), self._advance)

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        prev_max_event_ms = self.open_windows.note(before=batch_id).get("newest_ms")
        sum_cols = {
            "window_start_ms": self._definition.start(),
            "line_count": F.lit(1),
            "total": F.col("value_number"),
        }
        lines = batch_df.dropna(subset=CLOCK_MS).withColumns(sum_cols)
        on_time = lines.where(~self._definition.is_closed(F.lit(prev_max_event_ms)))
        partial_sums = on_time.unionByName(
            self.open_windows.read(before=batch_id), allowMissingColumns=True
        )
        aggregates = {
            "line_count": F.sum("line_count"),
            "total": F.sum("total"),
            "event_ms": F.max("event_ms"),
        }
        # The end-of-input marker has no event time, so its window is null.
        is_end_marker = F.isnull("window_start_ms")
        metric_exprs = {
            "newest_ms": F.max("event_ms"),
            "ends": F.count_if(is_end_marker),
        }
        sums, metrics = materialize_with_metrics(
            partial_sums.groupBy("window_start_ms").agg(*alias_columns(aggregates)),
            "sums",
            **metric_exprs,
        )

        max_event_ms = (
            END_OF_TIME_MS
            if metrics["ends"]
            else greatest_non_null(prev_max_event_ms, metrics["newest_ms"])
        )
        is_closed = (
            F.lit(True)
            if metrics["ends"]
            else self._definition.is_closed(F.lit(max_event_ms))
        )
        self.windows.append(sums.where(~is_end_marker & is_closed), batch_id)
        self.open_windows.replace(
            sums.where(~is_closed), batch_id, newest_ms=max_event_ms
        )


class DelayMonitorJob(StreamJob):
    """Maintains delivery delay quantiles by arrival hour in `hours`, using one small quantile sketch per hour."""

    def __init__(self, lines: DataFrame, folder: PathLike):
        super().__init__(lines.sparkSession, folder)
        quantile_ddl = ", ".join(f"{name} bigint" for name in DELAY_QUANTILES)
        self.hours = self.upsert_table(
            "hours",
            f"hour_start_ms bigint, line_count bigint, {quantile_ddl}",
            ["hour_start_ms"],
        )
        aggregates = {
            "line_count": F.count("*"),
            "delays": quantile_sketch(delivery_delay()),
        }
        hourly_stats = aggregate_windows(
            valid_lines(lines), [], "arrived_at", aggregates, HOUR_MS
        ).select(
            F.col("window_start_ms").alias("hour_start_ms"),
            "line_count",
            *quantiles("delays", DELAY_QUANTILES),
        )
        self.route_updates(hourly_stats, self.hours)


def audit_late_lines(
    lines: DataFrame, folder: PathLike, windows: EventWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Return each valid line's watermark and `late` flag, and write the raw late lines to `folder`/late_lines."""
    audited = windows.audit(valid_lines(lines), FEED_ORDER)
    audit_cols = ["line_id", "event_ms", "window_start_ms", "watermark_ms", "late"]
    raw = F.when(F.col("late"), F.struct(*lines.columns)).alias("raw")
    materialized = materialize(audited.select(*audit_cols, raw), "audited-lines")
    publish_snapshot(
        compact_for_write(materialized.where("late").select("raw.*")),
        f"{folder}/late_lines",
    )
    return materialized.select(*audit_cols)


def window_sum_table(spark: SparkSession, path: PathLike) -> UpsertTable:
    """Return the table of published window sums that `repair_window_sums` can correct."""
    return UpsertTable(spark, path, SUM_SCHEMA, ["window_start_ms"])


def repair_window_sums(
    sum_table: UpsertTable, lines: DataFrame, windows: EventWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Reconcile a `window_sum_table` with sums recomputed from all `lines`, upserting the windows that differ.

    Returns the pre-repair comparison, with `status` set to missing, short or complete.
    """
    expected = (
        valid_lines(lines).groupBy(windows.start()).agg(*window_aggregates().values())
    )
    joined = expected.toDF("window_start_ms", "full_count", "full_total").join(
        sum_table.read(), "window_start_ms", "left"
    )
    is_match = (F.col("line_count") == F.col("full_count")) & (
        F.col("total") == F.col("full_total")
    )
    comparison = joined.select(
        "window_start_ms",
        zero_if_null("line_count").alias("streamed_count"),
        zero_if_null("total").alias("streamed_total"),
        "full_count",
        "full_total",
        F.when(F.isnull("line_count"), "missing")
        .when(is_match, "complete")
        .otherwise("short")
        .alias("status"),
    )
    needs_repair = F.col("status") != "complete"
    comparison, metrics = materialize_with_metrics(
        comparison, "compared-sums", differing=F.count_if(needs_repair)
    )
    if metrics["differing"]:
        repairs = comparison.where(needs_repair).select(
            "window_start_ms", "full_count", "full_total"
        )
        sum_table.upsert(repairs.toDF(*sum_table.schema.names))
    return comparison


def _merge_partial_sums(
    partial_sums: DataFrame, *extra_keys: Column | str
) -> DataFrame:
    """Merge partial sums by window and `extra_keys`, keeping the latest `event_ms`.

    `value_text` is only meaningful for single-line groups.
    """
    return partial_sums.groupBy("window_start_ms", *extra_keys).agg(
        F.sum("line_count").alias("line_count"),
        F.sum("total").alias("total"),
        F.max("value_text").alias("value_text"),
        F.max("event_ms").alias("event_ms"),
    )
