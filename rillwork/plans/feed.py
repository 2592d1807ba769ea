"""Plans for the feed of `epoch_millis,value` lines.

Lines are ordered globally across connections by `arrived_at`, then `line_id`. The *watermark* is
the maximum event time seen minus one second. A five-second window closes when the watermark reaches
its end, and a line that arrives after its window has closed is *late*.
"""

from pyspark.sql import DataFrame, SparkSession

from rillwork.jobs.feed import (
    CorrectedSumJob,
    DelayMonitorJob,
    EventTimeSumJob,
    MicroBatchSumJob,
    audit_late_lines,
    repair_window_sums,
    window_sum_table,
)
from rillwork.jobs.quarantine import load_feed
from rillwork.reports.feed import (
    delay_sweep,
    disorder_profile,
    on_time_sums,
    window_firing,
)
from rillwork.scratch import resolve_output_folder
from rillwork.sources.replay import ReplaySource
from rillwork.sources.tables import read_table, stream_table


def event_time_sum_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Sum feed values over five-second event-time windows, dropping late lines.

    One row per `window_start_ms`. `printed_value` is `total` as a string, except that a single-line
    window preserves the value's original formatting, such as `007`.
    """
    job = EventTimeSumJob(
        stream_table(spark, tables, "feed_lines"), resolve_output_folder(spark, output)
    )
    return job.finish(one_delivery=True).windows.read().drop("printed")


def feed_allowed_lateness(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compute window sums with an allowed lateness of one minute.

    One row per `window_start_ms`, with separate counts of `on_time_lines` and `correction_lines`. Lines
    beyond the allowed lateness are written unparsed to the side table `dropped`.
    """
    job = CorrectedSumJob(
        stream_table(spark, tables, "feed_lines"), resolve_output_folder(spark, output)
    )
    return job.finish(one_delivery=True).sums.read()


def feed_micro_batch_sum(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compute window sums in daily micro-batches, advancing the watermark only between batches.

    One row per `window_start_ms`. This drops fewer lines than `event_time_sum_job` and is cheaper, but
    has higher latency: the latest windows are still open and are not emitted. A rerun with the same
    `output` resumes with the newly added days.
    """
    folder = resolve_output_folder(spark, output)
    replay = ReplaySource(
        read_table(spark, tables, "feed_lines").select("arrived_at", "line_text"),
        "arrived_at",
        folder,
    )
    job = MicroBatchSumJob(replay.stream, folder)
    replay.feed(job)
    return job.windows.read()


def feed_parse_quarantine(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return each feed line with its parsed fields or its quarantine reason.

    One row per `line_id`, read back from the `accepted` and `quarantine` outputs. `status` is `ok`,
    `too_few_fields`, `bad_time` or `bad_value`.
    """
    load_result = load_feed(
        read_table(spark, tables, "feed_lines"), resolve_output_folder(spark, output)
    )
    return load_result.all_rows.select(
        "line_id", "status", "event_ms", "value_text", "value_number"
    )


def feed_late_line_audit(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Report the watermark at each line's arrival and whether the line was late.

    One row per valid `line_id`, to explain why a line is missing from a sum. Late lines are also written
    unparsed to the `late_lines` table.
    """
    return audit_late_lines(
        read_table(spark, tables, "feed_lines"), resolve_output_folder(spark, output)
    )


def feed_backfill_reconcile(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish the on-time sums, reconcile them against the sums of all lines, and backfill the differences.

    One row per `window_start_ms`, showing its state before the backfill. `status` is `complete`, `short`
    if some of its lines were late, or `missing` if all were.
    """
    lines_df = read_table(spark, tables, "feed_lines")
    sums_table = window_sum_table(spark, resolve_output_folder(spark, output) / "sums")
    sums_table.upsert(on_time_sums(lines_df), number=0)
    return repair_window_sums(sums_table, lines_df)


def feed_window_firing(spark: SparkSession, tables: str) -> DataFrame:
    """Report each window's closing time and output latency.

    One row per `window_start_ms`, with the `closing_line_id`. A large `wait_ms` indicates an idle feed, a
    negative one a sender clock that runs ahead, and null a window that never closes.
    """
    return window_firing(read_table(spark, tables, "feed_lines"))


def feed_delay_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how much of the feed each candidate watermark delay would drop.

    One row per `delay_ms`, from zero to one hour, to show the trade-off between data loss and latency.
    """
    return delay_sweep(read_table(spark, tables, "feed_lines"))


def feed_disorder_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile out-of-order lines, idle gaps and clock skew for each connection.

    One row per `conn_id`, to identify the senders that cause late data. A negative `min_delay_ms` means
    that the sender's clock runs ahead, which makes lines from all other senders late.
    """
    return disorder_profile(read_table(spark, tables, "feed_lines"))


def approx_feed_delay_quantiles(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compute approximate quantiles of the delivery delay per hour.

    One row per `hour_start_ms` of arrival, with the median and the 95th and 99th percentiles. The job
    keeps one small sketch per hour, so it can monitor a feed of any volume.
    """
    job = DelayMonitorJob(
        stream_table(spark, tables, "feed_lines"), resolve_output_folder(spark, output)
    )
    return job.catch_up().hours.read()
